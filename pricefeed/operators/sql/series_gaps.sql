-- Calendar days missing strictly inside each (source, exact fuel name) stored series.
WITH d AS (SELECT DISTINCT source_id, fuel_type, date FROM daily_prices),
n AS (SELECT *, lead(date) OVER (PARTITION BY source_id, fuel_type ORDER BY date) AS nxt FROM d)
SELECT source_id, fuel_type, unnest(generate_series(date + 1, nxt - 1, INTERVAL 1 DAY))::DATE AS missing_date
FROM n WHERE nxt - date > 1
