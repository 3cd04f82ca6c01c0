-- Annual-archive readings dated in another year, per archive and reading year.
SELECT period_key, substr(maj, 1, 4)::INTEGER AS reading_year, count(*) AS readings, count(DISTINCT station_id) AS stations
FROM year_readings
WHERE maj IS NOT NULL AND regexp_matches(maj, '^[0-9]{4}') AND substr(maj, 1, 4)::INTEGER <> try_cast(period_key AS INTEGER)
GROUP BY ALL
