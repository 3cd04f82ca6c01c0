-- Price cuts per placed station and fuel, and how many another station within 10 km followed within 24 hours.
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
), b AS (SELECT *, lag(price) OVER (PARTITION BY station_id, nom ORDER BY ts) AS prev FROM p), placed AS (
  SELECT * FROM station_sites WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), near AS (
  SELECT a.station_id, b.station_id AS rival_id, 2 * 6371 * asin(sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))) AS km
  FROM placed a JOIN placed b ON a.station_id <> b.station_id
), cut AS (
  SELECT station_id, nom, ts FROM b JOIN placed USING (station_id) WHERE price < prev
), f AS (
  SELECT DISTINCT a.station_id, a.nom, a.ts
  FROM cut a JOIN near n ON n.station_id = a.station_id AND km <= 10
  JOIN cut r ON r.station_id = n.rival_id AND r.nom = a.nom AND r.ts > a.ts AND r.ts <= a.ts + INTERVAL 24 HOUR
)
SELECT station_id, nom AS fuel_type, count(*) AS cuts, count(f.ts) AS followed, count(f.ts) / count(*) AS share
FROM cut LEFT JOIN f USING (station_id, nom, ts) GROUP BY ALL
