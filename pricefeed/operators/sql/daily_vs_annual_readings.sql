-- Each distinct daily reading with the latest annual reading of the same station and fuel up to its time.
WITH y AS (
  SELECT station_id, nom, maj, valeur, id FROM year_readings
), d AS (
  SELECT station_id, _nom AS nom, _maj AS maj, _valeur AS valeur, _id AS id
  FROM (SELECT station_id, unnest(prix, recursive := true) FROM day_feed)
), r AS (
  SELECT feed, station_id, nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts, valeur::DOUBLE AS v
  FROM (SELECT 'y' AS feed, * FROM y UNION ALL BY NAME SELECT 'd' AS feed, * FROM d)
  WHERE nom IS NOT NULL AND id IS NOT NULL AND regexp_full_match(maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(valeur, '[+-]?[0-9]+(\.[0-9]+)?')
), p AS (
  SELECT feed, station_id, nom, ts, max(CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END) AS price
  FROM r WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT a.station_id, a.nom AS fuel_type, a.ts AS maj, a.price, b.ts AS annual_maj, b.price AS annual_price, round(a.price - b.price, 6) AS difference
FROM (SELECT * FROM p WHERE feed = 'd') a
ASOF LEFT JOIN (SELECT * FROM p WHERE feed = 'y') b ON a.station_id = b.station_id AND a.nom = b.nom AND a.ts >= b.ts
