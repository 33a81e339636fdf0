SELECT sale_id, club_id, payment ->> 'payment_id' AS payment_id,
       try_strptime(regexp_replace(
           payment ->> 'datetime',
           '^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(Z|[+-]\d\d:?\d\d)?$', '\1@\2'
       ), '%Y-%m-%d@%H:%M:%S') AS dt_payment,
       try_cast(payment ->> 'payment_amount' AS DECIMAL(18, 2)) AS payment_amount,
       payment ->> 'type' AS type_payment
FROM (SELECT sale_id, club_id, unnest(settlements) AS payment FROM documents WHERE feed = 'sales')
