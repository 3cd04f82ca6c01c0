-- Runs whose only events are WIP, started before 2022-03-01 00:00:00, with their age in hours.
SELECT run_id, min(source_id) AS source_id, min(start_date_time) AS start_date_time,
       epoch_us(TIMESTAMP '2022-03-01 00:00:00' - min(start_date_time)) / 3.6e9 AS age_hours
FROM run_ledger GROUP BY run_id
HAVING bool_and(status = 'WIP') AND min(start_date_time) < TIMESTAMP '2022-03-01 00:00:00'
