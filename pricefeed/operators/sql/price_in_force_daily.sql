-- Average price per fuel and day, each station's price weighing by the seconds it stood, for 30 days at most.
WITH r AS (
  SELECT station_id, nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts, valeur::DOUBLE AS v
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND maj IS NOT NULL AND valeur IS NOT NULL
    AND regexp_full_match(maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(valeur, '[+-]?[0-9]+(\.[0-9]+)?')
), p AS (
  SELECT station_id, nom, ts, max(CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END) AS price
  FROM r GROUP BY ALL
), s AS (
  SELECT *, least(lead(ts) OVER (PARTITION BY station_id, nom ORDER BY ts), ts + INTERVAL 30 DAY,
                  (SELECT max(ts)::DATE + 1 FROM p)::TIMESTAMP) AS until
  FROM p
), d AS (
  SELECT station_id, nom, price, ts, until, unnest(generate_series(ts::DATE::TIMESTAMP, until - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS day
  FROM s
), w AS (
  SELECT *, (epoch(least(until, day + INTERVAL 1 DAY)) - epoch(greatest(ts, day)))::BIGINT AS seconds FROM d
)
SELECT nom AS fuel_type, day::DATE AS date, sum(round(price * 1000000)::BIGINT * seconds)::DOUBLE / (sum(seconds) * 1000000) AS average_price, count(DISTINCT station_id) AS stations
FROM w GROUP BY ALL
