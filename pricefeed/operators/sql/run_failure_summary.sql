-- Runs, rows written and latest start per (source, final status, error type).
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn FROM run_ledger) WHERE rn = 1)
SELECT source_id, status, error_type, count(*) AS runs, sum(nb_rows) AS rows_written, max(start_date_time) AS last_start
FROM s GROUP BY ALL
