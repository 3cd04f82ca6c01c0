-- Latest reading time and its price per (station, exact fuel name); ties take the highest price.
WITH r AS (
  SELECT station_id, nom, try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts, valeur::DOUBLE AS v
  FROM year_readings
  WHERE nom IS NOT NULL AND id IS NOT NULL AND maj IS NOT NULL AND valeur IS NOT NULL
    AND regexp_full_match(maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(replace(maj, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(valeur, '[+-]?[0-9]+(\.[0-9]+)?')
), p AS (SELECT station_id, nom, ts, CASE WHEN ts < TIMESTAMP '2022-01-01 00:00:00' THEN v / 1000 ELSE v END AS price FROM r)
SELECT station_id, nom AS fuel_type, max(ts) AS maj, arg_max(price, (ts, price)) AS price FROM p GROUP BY station_id, nom
