-- One row per stored day (feed source 4, latest run per fuel and day) with a column per main fuel.
WITH series AS (
  SELECT fuel_type, date, arg_max_null(average_price, (execution_date_time, coalesce(average_price, '-infinity'::DOUBLE))) AS average_price
  FROM daily_prices WHERE source_id = 4 GROUP BY fuel_type, date
)
SELECT date,
  max(CASE WHEN fuel_type = 'Gazole' THEN average_price END) AS gazole,
  max(CASE WHEN fuel_type = 'SP95' THEN average_price END) AS sp95,
  max(CASE WHEN fuel_type = 'SP98' THEN average_price END) AS sp98,
  max(CASE WHEN fuel_type = 'E10' THEN average_price END) AS e10,
  max(CASE WHEN fuel_type = 'E85' THEN average_price END) AS e85,
  max(CASE WHEN fuel_type = 'GPLc' THEN average_price END) AS gplc
FROM series GROUP BY date
