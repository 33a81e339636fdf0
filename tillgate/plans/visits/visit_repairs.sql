SELECT *
FROM (
    SELECT club_id, visit_id, date_of_arrival, date_of_departure, duration_min, dt_entry, dt_exit,
           (epoch_us(dt_exit) - epoch_us(dt_entry)) // 60000000 AS duration,
           EXISTS (
               SELECT 1 FROM visit_patches p WHERE p.club_id = j.club_id AND p.visit_id = j.visit_id
           ) AS corrected,
           outlier AS closed_out
    FROM ({{judged_export}}) j
    WHERE reason IS NULL AND dt_entry <= TIMESTAMP '2025-09-15 00:00:00'
)
WHERE corrected OR closed_out
