-- Periods of unchanged price per station and fuel over the readings of both feeds.
WITH r AS (
  SELECT station_id, nom, id, maj, valeur FROM year_readings
  UNION ALL
  SELECT station_id, _nom, _id, _maj, _valeur FROM (SELECT station_id, unnest(prix, recursive := true) FROM day_feed)
), t AS (
  SELECT station_id, nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts, valeur::DOUBLE AS v
  FROM r WHERE nom IS NOT NULL AND id IS NOT NULL
    AND regexp_full_match(maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') AND regexp_full_match(valeur, '[+-]?[0-9]+(\.[0-9]+)?')
), p AS (
  SELECT station_id, nom, ts, max(CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END) AS price
  FROM t WHERE ts IS NOT NULL GROUP BY ALL
), c AS (SELECT *, CASE WHEN price = lag(price) OVER w THEN 0 ELSE 1 END AS fresh FROM p WINDOW w AS (PARTITION BY station_id, nom ORDER BY ts)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY station_id, nom ORDER BY ts) AS period FROM c),
g AS (SELECT station_id, nom, period, any_value(price) AS price, min(ts) AS valid_from, max(ts) AS last_seen, count(*) AS readings FROM s GROUP BY ALL)
SELECT station_id, nom AS fuel_type, price, valid_from, lead(valid_from) OVER (PARTITION BY station_id, nom ORDER BY valid_from) AS valid_to, last_seen, readings
FROM g
