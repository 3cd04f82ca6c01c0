-- (source, exact fuel name, day) keys stored more than once, with runs and price range.
SELECT source_id, fuel_type, date, count(*) AS copies, count(DISTINCT execution_date_time) AS runs,
       min(average_price) AS min_price, max(average_price) AS max_price
FROM daily_prices GROUP BY ALL HAVING count(*) > 1
