-- Newest stored date over every source and fuel, and the table's row count.
SELECT max(date) AS latest_date, count(*) AS rows FROM daily_prices
