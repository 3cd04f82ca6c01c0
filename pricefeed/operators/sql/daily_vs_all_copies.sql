-- Same-day mean vs mean over every archive copy, per exact fuel name and day of the reading.
WITH r AS (
  SELECT file_date, _nom AS nom, try_strptime(replace(_maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN lower(_valeur) = 'nan' THEN NULL ELSE _valeur::DOUBLE END AS v
  FROM (SELECT file_date, unnest(prix, recursive := true) FROM day_feed)
  WHERE _nom IS NOT NULL AND _id IS NOT NULL AND _maj IS NOT NULL AND _valeur IS NOT NULL
    AND regexp_full_match(_maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(replace(_maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND (regexp_full_match(_valeur, '[+-]?[0-9]+(\.[0-9]+)?') OR lower(_valeur) = 'nan')
), p AS (
  SELECT nom, ts::DATE AS day, ts::DATE = file_date AS same,
         round_even((CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END) * 1000000, 0)::BIGINT AS mm
  FROM r
), g AS (
  SELECT nom, day, sum(mm) AS s, count(mm) AS n,
         sum(CASE WHEN same THEN mm END) AS s1, count(CASE WHEN same THEN mm END) AS n1
  FROM p GROUP BY nom, day
), m AS (
  SELECT nom, day,
    CASE WHEN n1 > 0 THEN ((s1 // (n1 * 1000)) + CASE WHEN 2 * (s1 % (n1 * 1000)) > n1 * 1000
         OR (2 * (s1 % (n1 * 1000)) = n1 * 1000 AND (s1 // (n1 * 1000)) % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / 1000.0::DOUBLE END AS same_day_price,
    CASE WHEN n > 0 THEN ((s // (n * 1000)) + CASE WHEN 2 * (s % (n * 1000)) > n * 1000
         OR (2 * (s % (n * 1000)) = n * 1000 AND (s // (n * 1000)) % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / 1000.0::DOUBLE END AS all_copies_price
  FROM g
)
SELECT nom AS fuel_type, day AS date, same_day_price, all_copies_price, all_copies_price - same_day_price AS diff
FROM m
