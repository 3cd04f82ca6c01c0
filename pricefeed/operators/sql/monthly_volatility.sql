-- Per fuel and month: count, mean absolute value and sample spread of day-to-day stored price changes.
WITH series AS (
  SELECT fuel_type, date, arg_max_null(average_price, (execution_date_time, coalesce(average_price, '-infinity'::DOUBLE))) AS average_price
  FROM daily_prices WHERE source_id = 4 GROUP BY fuel_type, date
), v AS (SELECT * FROM series WHERE average_price IS NOT NULL),
c AS (SELECT fuel_type, date, average_price - lag(average_price) OVER (PARTITION BY fuel_type ORDER BY date) AS change FROM v)
SELECT fuel_type, date_trunc('month', date)::DATE AS month, count(*) AS changes,
  avg(abs(change)) AS mean_abs_change, stddev_samp(change) AS stddev_change
FROM c WHERE change IS NOT NULL GROUP BY ALL
