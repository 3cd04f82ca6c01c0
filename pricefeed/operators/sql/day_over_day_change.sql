-- Each valued stored day with the previous valued day of the same fuel.
WITH series AS (
  SELECT fuel_type, date, arg_max_null(average_price, (execution_date_time, coalesce(average_price, '-infinity'::DOUBLE))) AS average_price
  FROM daily_prices WHERE source_id = 4 GROUP BY fuel_type, date
), v AS (SELECT * FROM series WHERE average_price IS NOT NULL)
SELECT fuel_type, date, average_price,
  lag(date) OVER w AS prev_date, average_price - lag(average_price) OVER w AS change,
  (date - lag(date) OVER w)::INTEGER AS gap_days
FROM v WINDOW w AS (PARTITION BY fuel_type ORDER BY date)
