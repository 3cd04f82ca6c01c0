-- Readings found unchanged in two or more daily archives.
WITH r AS (SELECT file_date, station_id, unnest(prix, recursive := true) FROM day_feed)
SELECT station_id, _nom AS nom, _id AS id, _maj AS maj, _valeur AS valeur, count(DISTINCT file_date) AS archives,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM r WHERE _maj IS NOT NULL GROUP BY ALL HAVING count(DISTINCT file_date) >= 2
