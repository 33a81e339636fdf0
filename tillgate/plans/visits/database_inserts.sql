-- What the first daily load into a database without visit ids inserts.
WITH kept AS (
    FROM ({{judged_daily_batch}})
    WHERE reason IS NULL
      AND dt_entry < TIMESTAMP '2025-09-15 00:00:00'
      AND dt_exit < TIMESTAMP '2025-09-15 02:00:00'
      AND (last_day IS NULL OR dt_entry >= last_day)
)
SELECT 'total_visits' AS table_name, * EXCLUDE (visit_id) FROM ({{visit_rows}})
UNION ALL BY NAME
SELECT 'total_clients' AS table_name, * FROM ({{clients_daily_load}})
