-- Exponentially smoothed stored price per fuel (alpha 0.3), in date order, gaps ignored.
WITH RECURSIVE series AS (
  SELECT fuel_type, date, arg_max(average_price, (execution_date_time, average_price)) AS average_price
  FROM daily_prices WHERE source_id = 4 AND average_price IS NOT NULL GROUP BY fuel_type, date
), v AS (
  SELECT fuel_type, date, average_price, row_number() OVER (PARTITION BY fuel_type ORDER BY date) AS i
  FROM series WHERE average_price IS NOT NULL
), e(fuel_type, date, average_price, i, ewma) AS (
  SELECT fuel_type, date, average_price, i, average_price FROM v WHERE i = 1
  UNION ALL
  SELECT v.fuel_type, v.date, v.average_price, v.i, 0.3 * v.average_price + (1 - 0.3) * e.ewma
  FROM e JOIN v ON v.fuel_type = e.fuel_type AND v.i = e.i + 1
)
SELECT fuel_type, date, average_price, ewma FROM e
