WITH kept AS (FROM ({{judged_daily_batch}}) WHERE reason IS NULL),
variants AS (SELECT DISTINCT * FROM ({{client_rows}}))
FROM variants
WHERE client_id IN (
    SELECT client_id
    FROM (
        SELECT client_id, surname, phone FROM variants
        EXCEPT
        SELECT client_id, surname, coalesce(phone, '') FROM total_clients
    )
)
