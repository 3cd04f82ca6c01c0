-- Complete daily readings with a well-formed time dated on their own archive's day.
SELECT file_date, station_id, _nom AS nom,
       try_strptime(replace(_maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS maj, _valeur AS valeur
FROM (SELECT period_key, file_date, station_id, unnest(prix, recursive := true) FROM day_feed)
WHERE _nom IS NOT NULL AND _id IS NOT NULL AND _maj IS NOT NULL AND _valeur IS NOT NULL
  AND regexp_full_match(_maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(replace(_maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND substr(_maj, 1, 10)::DATE = file_date
