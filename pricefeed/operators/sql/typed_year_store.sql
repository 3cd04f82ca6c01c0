-- Distinct typed annual readings per year with their copy counts.
WITH r AS (
  SELECT period_key, station_id, nom, id, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN lower(valeur) = 'nan' THEN NULL ELSE valeur::DOUBLE END AS v
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND maj IS NOT NULL AND valeur IS NOT NULL
    AND regexp_full_match(maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND (regexp_full_match(valeur, '[+-]?[0-9]+(\.[0-9]+)?') OR lower(valeur) = 'nan')
)
SELECT TRY_CAST(period_key AS INTEGER) AS year, station_id, nom, id, ts AS maj,
       CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END AS price,
       count(*) AS copies
FROM r
GROUP BY ALL
