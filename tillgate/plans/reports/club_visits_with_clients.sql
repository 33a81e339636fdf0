SELECT visit_id, id_club, club_name, id_client, dt_entry, duration, week,
       earliest_contact AS first_contact,
       coalesce(dt_entry::DATE = earliest_contact, false) AS is_first, type_visit
FROM ({{reported_visits}})
WHERE club_name LIKE '%упальн%'
