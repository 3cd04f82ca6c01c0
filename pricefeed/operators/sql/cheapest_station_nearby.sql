-- Latest price per placed station and fuel, and the cheapest other station within 10 km (nearest, then lowest id).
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
), l AS (SELECT station_id, nom, arg_max(price, ts) AS price FROM p GROUP BY ALL), placed AS (
  SELECT * FROM station_sites WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), near AS (
  SELECT a.station_id, b.station_id AS rival_id, 2 * 6371 * asin(sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))) AS km
  FROM placed a JOIN placed b ON a.station_id <> b.station_id
), c AS (
  SELECT n.station_id, l.nom, rival_id, l.price AS rival_price, km,
         row_number() OVER (PARTITION BY n.station_id, l.nom ORDER BY l.price, km, rival_id) AS place
  FROM near n JOIN l ON l.station_id = n.rival_id WHERE km <= 10
)
SELECT l.station_id, l.nom AS fuel_type, l.price, rival_id, rival_price, km AS distance_km
FROM l JOIN placed USING (station_id) LEFT JOIN c ON c.station_id = l.station_id AND c.nom = l.nom AND place = 1
