-- Readings priced above 1.25 or below 0.75 times their fuel's median that day.
WITH r AS (
  SELECT period_key, station_id, nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts, valeur::DOUBLE AS v
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND maj IS NOT NULL AND valeur IS NOT NULL AND maj <> '' AND lower(valeur) <> 'nan'
), p AS (
  SELECT period_key, station_id, nom, ts, ts::DATE AS day,
         CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END AS price
  FROM r
), m AS (SELECT nom, day, median(price) AS median FROM p GROUP BY nom, day)
SELECT period_key, station_id, nom AS fuel_type, ts AS maj, price, median, price / median AS ratio
FROM p JOIN m USING (nom, day)
WHERE price > 1.25 * median OR price < 0.75 * median
