-- Mean per exact fuel name and day of the stations' own mean prices, with stations and readings counted.
WITH r AS (
  SELECT nom, station_id, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts, valeur::DOUBLE AS v
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND regexp_full_match(valeur, '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
), s AS (
  SELECT nom, ts::DATE AS date, station_id, count(*) AS n,
         avg(CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END) AS mean
  FROM r WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT nom AS fuel_type, date, avg(mean) AS average_price, count(*) AS stations, sum(n)::BIGINT AS readings
FROM s GROUP BY nom, date
