-- One row per (source, exact fuel name, day): latest execution, then latest trigger, then highest price.
SELECT fuel_type, date, average_price, source_id, trigger_date_time, execution_date_time
FROM (SELECT *, row_number() OVER (PARTITION BY source_id, fuel_type, date
        ORDER BY execution_date_time DESC, trigger_date_time DESC, average_price DESC NULLS LAST) AS rn
      FROM daily_prices)
WHERE rn = 1
