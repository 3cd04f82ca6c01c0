-- The five nearest other stations of every placed station, by distance and then id.
WITH placed AS (SELECT * FROM station_sites WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
near AS (
  SELECT a.station_id, b.station_id AS neighbour_id, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km
  FROM placed a JOIN placed b ON a.station_id <> b.station_id
), r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbour_id)::INT AS position FROM near)
SELECT station_id, position, neighbour_id, distance_km FROM r WHERE position <= 5
