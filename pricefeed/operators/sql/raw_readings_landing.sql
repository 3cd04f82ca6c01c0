-- One row per prix element of the daily feed, attributes renamed, text unchanged.
SELECT period_key, file_date, station_id, _nom AS nom, _id AS id, _maj AS maj, _valeur AS valeur
FROM (SELECT period_key, file_date, station_id, unnest(prix, recursive := true) FROM day_feed)
