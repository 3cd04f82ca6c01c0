-- Trailing seven-calendar-day mean of each fuel's stored price, missing days skipped.
WITH series AS (
  SELECT fuel_type, date, arg_max_null(average_price, (execution_date_time, coalesce(average_price, '-infinity'::DOUBLE))) AS average_price
  FROM daily_prices WHERE source_id = 4 GROUP BY fuel_type, date
)
SELECT fuel_type, date, average_price,
  avg(average_price) OVER w AS ma7, count(average_price) OVER w::INTEGER AS days_used
FROM series
WINDOW w AS (PARTITION BY fuel_type ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
