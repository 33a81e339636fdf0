WITH batch AS (
    SELECT DISTINCT * EXCLUDE (reply_id, place, day, stated_club_id)
    FROM ({{landed_visits}})
    WHERE day >= dt_open
), corrections AS (FROM visit_patches WHERE false),
kept AS (
    FROM ({{timed_visits}})
    WHERE NOT marked AND surname IS NOT NULL AND name IS NOT NULL
      AND dt_exit IS NOT NULL AND visit_day IS NOT NULL
      AND dt_entry <= TIMESTAMP '2025-09-15 00:00:00'
)
{{visit_rows}}
