-- Mean price per exact fuel name and calendar month, rounded half to even to 3 decimals.
WITH r AS (
  SELECT nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN lower(valeur) = 'nan' THEN NULL ELSE valeur::DOUBLE END AS v
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND maj IS NOT NULL AND valeur IS NOT NULL AND maj <> ''
), p AS (
  SELECT nom, date_trunc('month', ts)::DATE AS month,
         round_even((CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END) * 1000000, 0)::BIGINT AS mm
  FROM r
), g AS (SELECT nom, month, sum(mm) AS s, count(mm) AS n, count(*) AS n_readings FROM p GROUP BY nom, month)
SELECT nom AS fuel_type, month,
  CASE WHEN n > 0 THEN ((s // (n * 1000)) + CASE WHEN 2 * (s % (n * 1000)) > n * 1000
       OR (2 * (s % (n * 1000)) = n * 1000 AND (s // (n * 1000)) % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / 1000.0::DOUBLE END AS average_price,
  n_readings
FROM g
