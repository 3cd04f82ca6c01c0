-- Every used annual reading with its day and euro price (thousandths before 2022; 'nan' is null).
WITH r AS (
  SELECT period_key, station_id, nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN lower(valeur) = 'nan' THEN NULL ELSE valeur::DOUBLE END AS v
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND maj IS NOT NULL AND valeur IS NOT NULL AND maj <> ''
)
SELECT period_key, station_id, nom, ts::DATE AS date,
       CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END AS price
FROM r
