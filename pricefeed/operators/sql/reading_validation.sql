-- Every daily reading with its first defect, or 'ok'.
WITH r AS (SELECT period_key, file_date, station_id, unnest(prix, recursive := true) FROM day_feed)
SELECT period_key, file_date, station_id, _nom AS nom, _maj AS maj, _valeur AS valeur,
  CASE
    WHEN _nom IS NULL OR _id IS NULL OR _maj IS NULL OR _valeur IS NULL THEN 'incomplete'
    WHEN _maj = '' THEN 'empty_maj'
    WHEN NOT regexp_full_match(_maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
         OR try_strptime(replace(_maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_maj'
    WHEN NOT regexp_full_match(_valeur, '[+-]?[0-9]+(\.[0-9]+)?') AND lower(_valeur) <> 'nan' THEN 'bad_valeur'
    WHEN lower(_valeur) = 'nan' THEN 'no_value'
    WHEN try_strptime(replace(_maj, 'T', ' '), '%Y-%m-%d %H:%M:%S')::DATE <> file_date THEN 'stale'
    ELSE 'ok'
  END AS reason
FROM r
