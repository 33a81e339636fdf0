WITH daily AS (
    SELECT club_id, dt_payment::DATE AS date,
           coalesce(nullif(lower(trim(type_payment, ' ')), ''), 'unknown') AS payment_type,
           count(*) AS payment_count, coalesce(sum(payment_amount), 0)::DECIMAL(28, 2) AS amount
    FROM (SELECT DISTINCT * FROM payments)
    WHERE dt_payment IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY club_id, date), 0) AS share
FROM daily
