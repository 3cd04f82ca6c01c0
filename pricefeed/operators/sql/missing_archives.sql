-- Days of 2021-12-01..2022-02-28 whose daily archive was not landed, has no rows or has no readings.
WITH days AS (SELECT unnest(generate_series(DATE '2021-12-01', DATE '2022-02-28', INTERVAL 1 DAY))::DATE AS day),
landed AS (SELECT DISTINCT file_date AS day FROM archives WHERE kind = 'day'),
feed AS (SELECT file_date AS day, sum(len(prix)) AS n FROM day_feed GROUP BY file_date)
SELECT days.day,
  CASE WHEN landed.day IS NULL THEN 'not_landed' WHEN feed.day IS NULL THEN 'no_rows' WHEN feed.n = 0 THEN 'no_readings' END AS problem
FROM days LEFT JOIN landed ON days.day = landed.day LEFT JOIN feed ON days.day = feed.day
WHERE landed.day IS NULL OR feed.day IS NULL OR feed.n = 0
