-- Per daily archive: stations, readings, defect counts and whether it can be loaded.
WITH rows AS (SELECT file_date, station_id, len(prix) AS n FROM day_feed),
st AS (SELECT file_date, count(DISTINCT station_id) AS stations, count(*) AS station_rows,
              count(*) FILTER (WHERE n = 0) AS empty_stations, sum(n) AS readings FROM rows GROUP BY file_date),
r AS (SELECT file_date, unnest(prix, recursive := true) FROM day_feed),
c AS (
  SELECT file_date,
    _nom IS NOT NULL AND _id IS NOT NULL AND _maj IS NOT NULL AND _valeur IS NOT NULL AS complete,
    CASE WHEN regexp_full_match(_maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(_maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
    _maj, _valeur
  FROM r
),
q AS (
  SELECT file_date,
    count(*) FILTER (WHERE NOT complete) AS incomplete,
    count(*) FILTER (WHERE complete AND ((_maj <> '' AND ts IS NULL)
        OR (NOT regexp_full_match(_valeur, '[+-]?[0-9]+(\.[0-9]+)?') AND lower(_valeur) <> 'nan'))) AS malformed,
    count(*) FILTER (WHERE complete AND ts IS NOT NULL AND ts::DATE = file_date) AS same_day
  FROM c GROUP BY file_date
)
SELECT st.file_date, stations, station_rows, empty_stations, readings::BIGINT AS readings,
       coalesce(incomplete, 0) AS incomplete, coalesce(malformed, 0) AS malformed, coalesce(same_day, 0) AS same_day,
       readings > 0 AND coalesce(malformed, 0) = 0 AS loadable
FROM st LEFT JOIN q USING (file_date)
