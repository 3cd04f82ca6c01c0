-- Each run's event with the highest seq.
SELECT run_id, seq, source_id, trigger_date_time, start_date_time, end_date_time, status, nb_rows, error_message, error_type
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn FROM run_ledger)
WHERE rn = 1
