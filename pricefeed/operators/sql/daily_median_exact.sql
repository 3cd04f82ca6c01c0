-- Exact median price per exact fuel name and day (mean of the two middle values when even).
WITH r AS (
  SELECT nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts, valeur::DOUBLE AS v
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND maj IS NOT NULL AND valeur IS NOT NULL AND maj <> ''
    AND lower(valeur) <> 'nan'
), p AS (
  SELECT nom, ts::DATE AS day, CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END AS price FROM r
)
SELECT nom AS fuel_type, day AS date, median(price) AS median_price, count(*) AS n
FROM p GROUP BY nom, day
