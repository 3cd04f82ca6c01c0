-- Catch-up plan for 2022-03-01: each day's period key, URL, ZIP name, XML member and whether it was landed.
WITH b AS (
  SELECT greatest(coalesce(max(date), DATE '2022-03-01' - 29), DATE '2022-03-01' - 29) AS lo, DATE '2022-03-01' - 1 AS hi
  FROM daily_prices
), d AS (
  SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS period_key FROM b, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(d) WHERE lo <= hi
)
SELECT day, period_key, 'https://feed.pump-prices.invalid/day/' || period_key AS url,
       'fuel_day_' || period_key || '.zip' AS archive, 'fuel_day_' || period_key || '.xml' AS member,
       period_key IN (SELECT period_key FROM archives WHERE kind = 'day') AS landed
FROM d
