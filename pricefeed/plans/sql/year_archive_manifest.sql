-- Backfill plan for 2018..2023: each year's period key, URL, ZIP name, XML member and whether it was landed.
WITH y AS (SELECT lpad(range::VARCHAR, 4, '0') AS period_key FROM range(2018, 2024))
SELECT period_key, 'https://feed.pump-prices.invalid/year/' || period_key AS url,
       'fuel_year_' || period_key || '.zip' AS archive, 'fuel_year_' || period_key || '.xml' AS member,
       period_key IN (SELECT period_key FROM archives WHERE kind = 'year') AS landed
FROM y
