-- Quartiles of the stations' latest prices per fuel and day, for each area and (area null) for all stations.
WITH r AS (
  SELECT station_id, nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts, valeur::DOUBLE AS v
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND maj IS NOT NULL AND valeur IS NOT NULL
    AND regexp_full_match(maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(valeur, '[+-]?[0-9]+(\.[0-9]+)?')
), p AS (
  SELECT station_id, nom, ts, max(CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END) AS price
  FROM r GROUP BY ALL
), l AS (
  SELECT station_id, nom, ts::DATE AS day, arg_max(price, ts) AS price FROM p GROUP BY ALL
), g AS (
  SELECT area, nom, day, price FROM l JOIN station_sites USING (station_id) WHERE area IS NOT NULL
  UNION ALL SELECT NULL, nom, day, price FROM l
), q AS (
  SELECT area, nom, day, count(*) AS stations, round(quantile_cont(price, 0.25), 6) AS q1, round(quantile_cont(price, 0.75), 6) AS q3
  FROM g GROUP BY ALL
)
SELECT area, nom AS fuel_type, day AS date, stations, q1, q3, round(q3 - q1, 6) AS iqr FROM q
