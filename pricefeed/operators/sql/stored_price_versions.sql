-- Every stored price from the run that wrote it to the run that replaced it.
WITH v AS (
  SELECT source_id, fuel_type, date, execution_date_time, average_price
  FROM daily_prices
  QUALIFY row_number() OVER (PARTITION BY source_id, fuel_type, date, execution_date_time
                             ORDER BY trigger_date_time DESC, average_price DESC NULLS LAST) = 1
)
SELECT source_id, fuel_type, date, row_number() OVER w AS version, average_price,
  execution_date_time AS valid_from, lead(execution_date_time) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY source_id, fuel_type, date ORDER BY execution_date_time)
