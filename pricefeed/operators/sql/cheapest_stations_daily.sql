-- The three cheapest stations per exact fuel name and day by their lowest same-day price.
WITH r AS (
  SELECT file_date, station_id, _nom AS nom, try_strptime(replace(_maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
         TRY_CAST(_valeur AS DOUBLE) AS v
  FROM (SELECT file_date, station_id, unnest(prix, recursive := true) FROM day_feed)
  WHERE _nom IS NOT NULL AND _id IS NOT NULL AND _maj IS NOT NULL AND _valeur IS NOT NULL
    AND regexp_full_match(_maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(_valeur, '[+-]?[0-9]+(\.[0-9]+)?')
), best AS (
  SELECT nom, file_date, station_id,
         min(CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END) AS price
  FROM r WHERE ts::DATE = file_date GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nom, file_date ORDER BY price, station_id) AS rank FROM best
)
SELECT nom AS fuel_type, file_date AS date, rank::INTEGER AS rank, station_id, price FROM ranked WHERE rank <= 3
