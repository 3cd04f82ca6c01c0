-- Readings repeated identically within one archive and station.
WITH r AS (SELECT file_date, station_id, unnest(prix, recursive := true) FROM day_feed)
SELECT file_date, station_id, _nom AS nom, _id AS id, _maj AS maj, _valeur AS valeur, count(*) AS copies
FROM r GROUP BY ALL HAVING count(*) >= 2
