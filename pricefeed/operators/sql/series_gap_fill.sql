-- Every calendar day of each fuel's stored span, carrying the last valued price forward.
WITH series AS (
  SELECT fuel_type, date, arg_max_null(average_price, (execution_date_time, coalesce(average_price, '-infinity'::DOUBLE))) AS average_price
  FROM daily_prices WHERE source_id = 4 GROUP BY fuel_type, date
), n AS (
  SELECT fuel_type, date, average_price,
    last_value(average_price IGNORE NULLS) OVER (PARTITION BY fuel_type ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried,
    lead(date) OVER (PARTITION BY fuel_type ORDER BY date) AS nxt
  FROM series
), e AS (
  SELECT fuel_type, date AS stored, average_price, carried,
         unnest(generate_series(date, coalesce(nxt - 1, date), INTERVAL 1 DAY))::DATE AS day
  FROM n
)
SELECT fuel_type, day AS date, carried AS price, (day <> stored OR average_price IS NULL) AS filled FROM e
