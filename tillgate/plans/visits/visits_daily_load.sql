WITH kept AS (
    FROM ({{judged_daily_batch}}) j
    WHERE reason IS NULL
      AND dt_entry < TIMESTAMP '2025-09-15 00:00:00'
      AND dt_exit < TIMESTAMP '2025-09-15 02:00:00'
      AND (last_day IS NULL OR dt_entry >= last_day)
      AND NOT EXISTS (
          SELECT 1 FROM total_visits s WHERE s.id_club = j.club_id AND s.visit_id = j.visit_id
      )
)
{{visit_rows}}
