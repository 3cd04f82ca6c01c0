-- Logged row counts against stored rows per (source, run start).
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn FROM run_ledger) WHERE rn = 1),
l AS (SELECT source_id, start_date_time, sum(nb_rows) AS logged_rows,
             CASE WHEN min(status) <> max(status) THEN 'MIXED' ELSE min(status) END AS status
      FROM s GROUP BY ALL),
t AS (SELECT source_id, execution_date_time AS start_date_time, count(*) AS stored_rows FROM daily_prices GROUP BY ALL)
SELECT coalesce(l.source_id, t.source_id) AS source_id, coalesce(l.start_date_time, t.start_date_time) AS start_date_time,
       l.status, coalesce(l.logged_rows, 0)::BIGINT AS logged_rows, coalesce(t.stored_rows, 0)::BIGINT AS stored_rows,
       coalesce(l.logged_rows, 0) <> coalesce(t.stored_rows, 0) AS mismatch
FROM l FULL OUTER JOIN t ON l.source_id = t.source_id AND l.start_date_time = t.start_date_time
