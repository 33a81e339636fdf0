WITH cards AS (
    SELECT client_id, first_contact, surname, coalesce(phone, '') AS phone,
           coalesce(email, '') AS email
    FROM total_clients
), kept AS (
    FROM cards
    QUALIFY row_number() OVER (
        PARTITION BY client_id, first_contact ORDER BY surname DESC, phone DESC, email DESC
    ) = 1
)
SELECT client_id, first_contact AS changed_on, field,
       lag(new_value) OVER (PARTITION BY client_id, field ORDER BY first_contact) AS old_value,
       new_value
FROM kept UNPIVOT (new_value FOR field IN (surname, phone, email))
QUALIFY old_value <> new_value
