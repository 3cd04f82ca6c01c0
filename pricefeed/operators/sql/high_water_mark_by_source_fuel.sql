-- Newest date, stored days and lag behind the global newest date per (source, exact fuel name).
SELECT source_id, fuel_type, max(date) AS latest_date, count(DISTINCT date) AS days_stored,
       ((SELECT max(date) FROM daily_prices) - max(date))::INTEGER AS lag_days
FROM daily_prices GROUP BY source_id, fuel_type
