-- Days a catch-up on 2022-03-01 must load: max(newest stored date, today - 29) .. yesterday.
WITH b AS (
  SELECT greatest(coalesce(max(date), DATE '2022-03-01' - 29), DATE '2022-03-01' - 29) AS lo, DATE '2022-03-01' - 1 AS hi
  FROM daily_prices
)
SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS period_key
FROM b, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(d)
WHERE lo <= hi
