-- Series of distinct reading times per station and fuel without a gap of more than fourteen days.
WITH r AS (
  SELECT DISTINCT station_id, nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND valeur IS NOT NULL
    AND regexp_full_match(maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
), g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 14 DAY THEN 0 ELSE 1 END AS fresh
  FROM r WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY station_id, nom ORDER BY ts)
), s AS (SELECT *, sum(fresh) OVER (PARTITION BY station_id, nom ORDER BY ts) AS spell FROM g)
SELECT station_id, nom AS fuel_type, min(ts) AS first_reading, max(ts) AS last_reading, count(*) AS readings, count(DISTINCT ts::DATE) AS days
FROM s GROUP BY station_id, nom, spell
