-- Readings per (archive day, days between the reading's date and the archive day).
WITH r AS (SELECT file_date, unnest(prix, recursive := true) FROM day_feed)
SELECT file_date, (file_date - try_cast(substr(_maj, 1, 10) AS DATE))::INTEGER AS lag_days, count(*) AS readings
FROM r WHERE _maj IS NOT NULL AND regexp_matches(_maj, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(substr(_maj, 1, 10) AS DATE) IS NOT NULL
GROUP BY ALL
