-- First and last reading time, sorted fuels and readings per station across both feeds.
WITH p AS (
  SELECT station_id, nom, maj FROM year_readings
  UNION ALL
  SELECT station_id, _nom, _maj FROM (SELECT station_id, unnest(prix, recursive := true) FROM day_feed)
), v AS (
  SELECT station_id, nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts FROM p
  WHERE nom IS NOT NULL AND regexp_full_match(maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT station_id, min(ts) AS first_seen, max(ts) AS last_seen, list_sort(list_distinct(list(nom))) AS fuels, count(*) AS readings
FROM v WHERE ts IS NOT NULL GROUP BY station_id
