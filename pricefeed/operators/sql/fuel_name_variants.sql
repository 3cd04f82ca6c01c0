-- Exact fuel names whose trimmed, lower-cased form is shared with another exact name.
WITH p AS (
  SELECT nom FROM year_readings
  UNION ALL
  SELECT _nom FROM (SELECT unnest(prix, recursive := true) FROM day_feed)
), g AS (SELECT nom, count(*) AS readings FROM p WHERE nom IS NOT NULL GROUP BY nom),
f AS (SELECT lower(regexp_replace(nom, '^\s+|\s+$', '', 'g')) AS folded, nom, readings FROM g)
SELECT folded, nom, readings FROM (SELECT *, count(*) OVER (PARTITION BY folded) AS k FROM f) WHERE k >= 2
