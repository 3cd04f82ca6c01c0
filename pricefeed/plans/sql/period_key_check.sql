-- Each landing's period key read back as a day or year and checked against its kind, date and name.
WITH k AS (
  SELECT *, CASE WHEN regexp_full_match(period_key, '[0-9]{8}') THEN try_strptime(period_key, '%Y%m%d')::DATE END AS key_date,
            CASE WHEN regexp_full_match(period_key, '[0-9]{4}') THEN period_key::INTEGER END AS key_year
  FROM archives
)
SELECT archive, landed_at, kind, period_key, key_date, key_year,
  coalesce(((kind = 'day' AND key_date IS NOT NULL AND key_date = file_date)
         OR (kind = 'year' AND key_year IS NOT NULL AND file_date IS NULL)) AND contains(archive, period_key), false) AS valid
FROM k
