-- Readings, active days, share of all rows and busyness rank per station.
WITH s AS (
  SELECT station_id, count(*) AS readings, count(DISTINCT substr(maj, 1, 10)) AS active_days FROM year_readings GROUP BY station_id
)
SELECT station_id, readings, active_days, readings / sum(readings) OVER () AS share,
       dense_rank() OVER (ORDER BY readings DESC)::INTEGER AS rank
FROM s
