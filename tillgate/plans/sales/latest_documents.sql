-- The last version of each sale or refund among the landed records in "chosen".
SELECT feed, club_id, reply_id, day, fetched_at,
       record ->> (CASE WHEN feed = 'sales' THEN 'sale_id' ELSE 'refund_id' END) AS document_id,
       record ->> 'sale_id' AS sale_id, record ->> 'client_id' AS client_id,
       coalesce(record ->> 'club_id', club_id) AS own_club_id,
       try_strptime(regexp_replace(
           record ->> 'datetime',
           '^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(Z|[+-]\d\d:?\d\d)?$', '\1@\2'
       ), '%Y-%m-%d@%H:%M:%S') AS dt,
       try_cast(record ->> 'total_discount' AS DECIMAL(18, 2)) AS total_discount,
       try_cast(record ->> 'total_amount' AS DECIMAL(18, 2)) AS total_payment_amount,
       json_extract(record, '$.products[*]') AS items,
       json_extract(record, '$.payments[*]') AS settlements
FROM chosen
WHERE document_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, club_id, document_id ORDER BY reply_id DESC, place DESC
) = 1
