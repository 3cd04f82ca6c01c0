-- Readings of the daily archives whose four attributes are all non-null, fuel code dropped.
SELECT period_key, file_date, station_id, _nom AS nom, _maj AS maj, _valeur AS valeur
FROM (SELECT period_key, file_date, station_id, unnest(prix, recursive := true) FROM day_feed)
WHERE _nom IS NOT NULL AND _id IS NOT NULL AND _maj IS NOT NULL AND _valeur IS NOT NULL
