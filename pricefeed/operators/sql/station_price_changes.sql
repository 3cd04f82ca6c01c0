-- Every actual price change per station and exact fuel name, readings at one time collapsed to the highest price.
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
), l AS (SELECT *, lag(price) OVER (PARTITION BY station_id, nom ORDER BY ts) AS prev_price FROM p)
SELECT station_id, nom AS fuel_type, ts AS maj, price, prev_price, price - prev_price AS change
FROM l WHERE prev_price IS NOT NULL AND price <> prev_price
