WITH calendar AS (
    SELECT id_club,
           unnest(generate_series(min(dt_entry)::DATE, max(dt_entry)::DATE, INTERVAL 1 DAY))::DATE
               AS date
    FROM total_visits
    GROUP BY id_club
)
SELECT c.id_club, c.date, count(v.id_club) AS visits
FROM calendar c LEFT JOIN total_visits v ON v.id_club = c.id_club AND v.dt_entry::DATE = c.date
GROUP BY c.id_club, c.date
