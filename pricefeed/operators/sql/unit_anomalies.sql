-- Annual readings whose price text looks like the wrong unit for its time.
WITH r AS (
  SELECT period_key, nom, valeur, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND maj IS NOT NULL AND valeur IS NOT NULL
    AND regexp_full_match(maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(valeur, '[+-]?[0-9]+(\.[0-9]+)?')
), k AS (
  SELECT period_key, nom, ts < TIMESTAMP '2022-01-01 00:00:00' AS old_unit,
    CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' AND contains(valeur, '.') THEN 'decimal_before_cutoff'
         WHEN ts >= TIMESTAMP '2022-01-01 00:00:00' AND NOT contains(valeur, '.') THEN 'integer_after_cutoff' END AS kind
  FROM r WHERE ts IS NOT NULL
)
SELECT period_key, nom, old_unit, kind, count(*) AS readings FROM k WHERE kind IS NOT NULL GROUP BY ALL
