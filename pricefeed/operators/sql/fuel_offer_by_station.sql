-- Sorted distinct fuel names per (annual archive, station).
SELECT period_key, station_id, list_sort(list_distinct(list(nom))) AS fuels, len(list_distinct(list(nom)))::INTEGER AS n_fuels
FROM year_readings WHERE nom IS NOT NULL GROUP BY period_key, station_id
