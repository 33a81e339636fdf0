WITH visits AS (
    SELECT visit_id, stated_club_id AS club_id, client_id, surname, name, patronymic, birthday,
           email, sex, phone, visit_date, date_of_arrival, date_of_departure, duration_min,
           nomenklature_name, nomenklature_id, c.dt_open, time_open, time_close, region, club_name
    FROM ({{landed_visits}}) v JOIN clubs c ON c.club_id = v.club_id
    WHERE day >= c.dt_open
)
SELECT CASE WHEN COLUMNS('.+')::VARCHAR <> '' THEN COLUMNS('.+') END AS "\0"
FROM visits
