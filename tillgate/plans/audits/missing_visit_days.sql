WITH covered AS (SELECT DISTINCT id_club, dt_entry::DATE AS date FROM total_visits)
SELECT a.id_club, a.date + 1 AS first_day, min(b.date) - 1 AS last_day,
       (min(b.date) - a.date - 1)::INTEGER AS days
FROM covered a JOIN covered b ON b.id_club = a.id_club AND b.date > a.date
GROUP BY a.id_club, a.date
HAVING min(b.date) > a.date + 1
