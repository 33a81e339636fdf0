-- Each club's variants of the clients of the cleaned visits in "kept".
SELECT client_id, surname, name, patronymic AS middle_name, coalesce(birthday, '') AS dt_birth,
       coalesce(email, '') AS email, sex, coalesce(phone, '') AS phone,
       min(visit_day) AS first_contact
FROM kept
WHERE client_id IS NOT NULL
GROUP BY club_id, 1, 2, 3, 4, 5, 6, 7, 8
