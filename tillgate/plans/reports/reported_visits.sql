SELECT v.*, club_name,
       (SELECT min(first_contact) FROM total_clients WHERE client_id = id_client)
           AS earliest_contact
FROM ({{typed_visits}}) v JOIN clubs ON club_id = id_club
WHERE dt_entry >= TIMESTAMP '2024-08-01 00:00:00'
