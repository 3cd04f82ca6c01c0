-- Distinct (name, code) pairs across both feeds and whether names and codes map one to one.
WITH p AS (
  SELECT nom, id FROM year_readings
  UNION ALL
  SELECT _nom, _id FROM (SELECT unnest(prix, recursive := true) FROM day_feed)
), g AS (SELECT nom, id, count(*) AS readings FROM p WHERE nom IS NOT NULL AND id IS NOT NULL GROUP BY nom, id)
SELECT nom, id, readings, count(*) OVER (PARTITION BY nom) AS codes_for_name, count(*) OVER (PARTITION BY id) AS names_for_code,
       count(*) OVER (PARTITION BY nom) > 1 OR count(*) OVER (PARTITION BY id) > 1 AS conflict
FROM g
