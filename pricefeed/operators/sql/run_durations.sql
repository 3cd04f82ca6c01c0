-- Duration, outcome and rows of every run with a closing event.
SELECT run_id, source_id, start_date_time, status, nb_rows,
       epoch_us(end_date_time - start_date_time) / 1e6 AS duration_s
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn
      FROM run_ledger WHERE seq = 1 AND status IN ('OK', 'FAILED'))
WHERE rn = 1
