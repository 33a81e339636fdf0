WITH marks AS (
    SELECT club_id, 'visits' AS feed, dt_open AS first_start,
           (SELECT max(dt_entry)::DATE FROM total_visits WHERE id_club = c.club_id) AS last_day
    FROM clubs c
    UNION ALL
    SELECT club_id, 'sales', DATE '2025-06-01',
           (SELECT max(dt_payment)::DATE FROM payments p WHERE p.club_id = c.club_id)
    FROM clubs c
)
SELECT club_id, feed, last_day, coalesce(last_day + 1, first_start) AS resume_day,
       greatest(DATE '2025-09-15' - resume_day, 0)::INTEGER AS days_due
FROM marks
