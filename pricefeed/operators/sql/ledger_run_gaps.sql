-- Days inside each source's stored span that no successful run covered, with the failed runs in each gap.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn FROM run_ledger) WHERE rn = 1),
ok AS (SELECT DISTINCT source_id, start_date_time FROM s WHERE status = 'OK'),
covered AS (
  SELECT DISTINCT d.source_id, d.date FROM daily_prices d
  JOIN ok ON ok.source_id = d.source_id AND ok.start_date_time = d.execution_date_time
),
gaps AS (
  SELECT source_id, date AS gap_start, nxt AS gap_end
  FROM (SELECT *, lead(date) OVER (PARTITION BY source_id ORDER BY date) AS nxt FROM covered)
  WHERE nxt - date > 1
),
counted AS (
  SELECT g.source_id, g.gap_start, g.gap_end,
         count(f.start_date_time) FILTER (WHERE f.start_date_time::DATE > g.gap_start AND f.start_date_time::DATE <= g.gap_end) AS failed_runs
  FROM gaps g LEFT JOIN (SELECT source_id, start_date_time FROM s WHERE status <> 'OK') f ON f.source_id = g.source_id
  GROUP BY ALL
)
SELECT source_id, unnest(generate_series(gap_start + 1, gap_end - 1, INTERVAL 1 DAY))::DATE AS missing_date, gap_start, gap_end, failed_runs
FROM counted
