-- Chained monthly index per fuel from the price ratios of stations present in two successive months.
WITH r AS (
  SELECT station_id, nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts, valeur::DOUBLE AS v
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND regexp_full_match(maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(valeur, '[+-]?[0-9]+(\.[0-9]+)?')
), p AS (
  SELECT station_id, nom, ts, max(CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END) AS price
  FROM r WHERE ts IS NOT NULL AND v > 0 GROUP BY ALL
), m AS (SELECT nom, date_trunc('month', ts)::DATE AS month, station_id, avg(price) AS price FROM p GROUP BY ALL),
o AS (SELECT nom, month, lag(month) OVER (PARTITION BY nom ORDER BY month) AS before FROM (SELECT DISTINCT nom, month FROM m)),
c AS (
  SELECT o.nom, o.month, count(b.price) AS matched, avg(ln(a.price / b.price)) AS change
  FROM o JOIN m a ON a.nom = o.nom AND a.month = o.month
  LEFT JOIN m b ON b.nom = o.nom AND b.month = o.before AND b.station_id = a.station_id GROUP BY ALL
), k AS (SELECT *, count(*) FILTER (change IS NULL) OVER (PARTITION BY nom ORDER BY month) AS chain FROM c)
SELECT nom AS fuel_type, month, matched, exp(change) AS change,
  100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY nom, chain ORDER BY month)) AS price_index
FROM k
