WITH pool AS (
    SELECT * REPLACE (coalesce(dt_birth, '') AS dt_birth, coalesce(email, '') AS email,
                      coalesce(phone, '') AS phone)
    FROM (
        SELECT *, 'stored' AS source FROM total_clients
        UNION ALL
        SELECT *, 'backfill' FROM ({{clients_backfill}})
    )
), summary AS (
    SELECT client_id, min(first_contact) AS earliest,
           count(DISTINCT [surname, name, middle_name, dt_birth, email, sex, phone]) AS variants,
           CASE WHEN count(DISTINCT source) = 2 THEN 'both' ELSE min(source) END AS origin
    FROM pool
    GROUP BY client_id
)
SELECT client_id, surname, name, middle_name, dt_birth, email, sex, phone,
       earliest AS first_contact, variants, origin
FROM pool JOIN summary USING (client_id)
QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY pool.first_contact DESC, surname DESC, name DESC, middle_name DESC NULLS LAST,
             dt_birth DESC, email DESC, sex DESC NULLS LAST, phone DESC
) = 1
