-- Distinct stations and readings per exact fuel name and archive day, same-day readings only.
SELECT _nom AS fuel_type, file_date AS date, count(DISTINCT station_id) AS stations, count(*) AS readings
FROM (SELECT file_date, station_id, unnest(prix, recursive := true) FROM day_feed)
WHERE _nom IS NOT NULL AND _id IS NOT NULL AND _maj IS NOT NULL AND _valeur IS NOT NULL
  AND regexp_full_match(_maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(replace(_maj, 'T', ' '), '%Y-%m-%d %H:%M:%S')::DATE = file_date
GROUP BY _nom, file_date
