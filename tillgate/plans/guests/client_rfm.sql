WITH bought AS (
    SELECT client_id, (DATE '2025-09-15' - max(dt)::DATE)::INTEGER AS recency_days,
           count(DISTINCT [club_id, sale_id]) AS bill_count,
           coalesce(sum(total_payment_amount), 0) AS amount
    FROM (SELECT DISTINCT * FROM bills)
    WHERE client_id IS NOT NULL AND dt < TIMESTAMP '2025-09-15 00:00:00'
    GROUP BY client_id
), returned AS (
    SELECT client_id, sum(total_piece) AS amount
    FROM (SELECT DISTINCT * FROM refunds)
    WHERE dt_refund < TIMESTAMP '2025-09-15 00:00:00'
    GROUP BY client_id
), clients AS (
    SELECT client_id, recency_days, bill_count,
           (b.amount - coalesce(r.amount, 0))::DECIMAL(28, 2) AS net_spend
    FROM bought b LEFT JOIN returned r USING (client_id)
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())
           ::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY bill_count) - 1) // count(*) OVER ())
           ::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // count(*) OVER ())
           ::INTEGER AS m_score
FROM clients
