WITH RECURSIVE contacts AS (
    SELECT client_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS contact
    FROM total_clients
    WHERE length(contact) = 10 AND contact <> repeat(contact[1], 10)
    UNION
    SELECT client_id, lower(trim(email, ' ')) FROM total_clients WHERE email LIKE '%@%'
), links AS (
    SELECT a.client_id AS here, b.client_id AS there FROM contacts a JOIN contacts b USING (contact)
), reached (client_id, relative) AS (
    SELECT client_id, client_id FROM total_clients
    UNION
    SELECT client_id, there FROM reached JOIN links ON here = relative
)
SELECT client_id, min(relative) AS household_id, count(*) AS household_size
FROM reached
GROUP BY client_id
