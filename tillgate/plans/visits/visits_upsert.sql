WITH batch AS (
    FROM ({{landed_visits}})
    WHERE day >= dt_open AND visit_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY club_id, visit_id ORDER BY reply_id DESC, place DESC
    ) = 1
), corrections AS (FROM visit_patches WHERE false),
kept AS (
    FROM ({{judged_visits}}) WHERE reason IS NULL AND dt_entry <= TIMESTAMP '2025-09-15 00:00:00'
), incoming AS ({{visit_rows}})
SELECT *, 'kept' AS action FROM total_visits ANTI JOIN incoming USING (id_club, visit_id)
UNION ALL
SELECT *, 'replaced' FROM incoming SEMI JOIN total_visits USING (id_club, visit_id)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN total_visits USING (id_club, visit_id)
