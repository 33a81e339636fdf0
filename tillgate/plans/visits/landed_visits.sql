-- The visit records of the landing zone; club_id is the club that was asked.
SELECT reply_id, place, day, dt_open, record ->> 'club_id' AS stated_club_id,
       record ->> 'visit_id' AS visit_id, club_id, record ->> 'client_id' AS client_id,
       record ->> 'surname' AS surname, record ->> 'name' AS name,
       record ->> 'patronymic' AS patronymic, record ->> 'birthday' AS birthday,
       record ->> 'email' AS email, record ->> 'sex' AS sex, record ->> 'phone' AS phone,
       record ->> 'visit_date' AS visit_date,
       record ->> 'date_of_arrival' AS date_of_arrival,
       record ->> 'date_of_departure' AS date_of_departure,
       try_cast(record ->> 'duration_min' AS DOUBLE) AS duration_min,
       record ->> 'nomenklature_name' AS nomenklature_name,
       record ->> 'nomenklature_id' AS nomenklature_id
FROM ({{landed_records}})
WHERE feed = 'visits'
