-- Daily gaps between unrounded means: SP98 - E10 and E10 - Gazole.
WITH r AS (
  SELECT nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN lower(valeur) = 'nan' THEN NULL ELSE valeur::DOUBLE END AS v
  FROM year_readings
  WHERE nom IN ('SP98', 'E10', 'Gazole') AND id IS NOT NULL AND maj IS NOT NULL AND valeur IS NOT NULL AND maj <> ''
), p AS (
  SELECT nom, ts::DATE AS day,
         round_even((CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END) * 1000000, 0)::BIGINT AS mm
  FROM r
), g AS (
  SELECT day,
    sum(CASE WHEN nom = 'SP98' THEN mm END)::DOUBLE / (count(CASE WHEN nom = 'SP98' THEN mm END) * 1000000.0::DOUBLE) AS sp98,
    sum(CASE WHEN nom = 'E10' THEN mm END)::DOUBLE / (count(CASE WHEN nom = 'E10' THEN mm END) * 1000000.0::DOUBLE) AS e10,
    sum(CASE WHEN nom = 'Gazole' THEN mm END)::DOUBLE / (count(CASE WHEN nom = 'Gazole' THEN mm END) * 1000000.0::DOUBLE) AS gazole
  FROM p GROUP BY day
)
SELECT day AS date, sp98 - e10 AS sp98_minus_e10, e10 - gazole AS e10_minus_gazole
FROM g WHERE sp98 IS NOT NULL AND e10 IS NOT NULL
