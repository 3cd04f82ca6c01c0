-- Each station's mean gap to the unrounded national daily mean of the same fuel.
WITH r AS (
  SELECT period_key, station_id, nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts, valeur::DOUBLE AS v
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND maj IS NOT NULL AND valeur IS NOT NULL AND maj <> '' AND lower(valeur) <> 'nan'
), p AS (
  SELECT period_key, station_id, nom, ts, ts::DATE AS day,
         CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END AS price
  FROM r
), m AS (SELECT nom, day, avg(price) AS day_mean FROM p GROUP BY nom, day)
SELECT station_id, nom AS fuel_type, count(*) AS readings, avg(price - day_mean) AS mean_gap
FROM p JOIN m USING (nom, day) GROUP BY station_id, nom
