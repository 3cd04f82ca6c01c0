-- Mean over every archive copy of every well-formed reading, per exact fuel name and day of the reading.
WITH r AS (
  SELECT _nom AS nom, try_strptime(replace(_maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN lower(_valeur) = 'nan' THEN NULL ELSE _valeur::DOUBLE END AS v
  FROM (SELECT unnest(prix, recursive := true) FROM day_feed)
  WHERE _nom IS NOT NULL AND _id IS NOT NULL AND _maj IS NOT NULL AND _valeur IS NOT NULL
    AND regexp_full_match(_maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(replace(_maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND (regexp_full_match(_valeur, '[+-]?[0-9]+(\.[0-9]+)?') OR lower(_valeur) = 'nan')
), g AS (
  SELECT nom, ts::DATE AS day, count(*) AS n_readings, count(v) AS n,
         sum(round_even((CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END) * 1000000, 0)::BIGINT) AS s
  FROM r GROUP BY ALL
)
SELECT nom AS fuel_type, day AS date,
  CASE WHEN n > 0 THEN ((s // (n * 1000)) + CASE WHEN 2 * (s % (n * 1000)) > n * 1000
       OR (2 * (s % (n * 1000)) = n * 1000 AND (s // (n * 1000)) % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / 1000.0::DOUBLE END AS average_price,
  n_readings
FROM g
