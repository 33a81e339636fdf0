WITH marked AS (
    SELECT *, coalesce(
               dt > lag(dt) OVER (PARTITION BY club_id, client_id ORDER BY dt) + INTERVAL 60 MINUTE,
               true
           ) AS opens
    FROM (SELECT DISTINCT * FROM bills WHERE client_id IS NOT NULL AND dt IS NOT NULL)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY club_id, client_id ORDER BY dt) AS session_no
    FROM marked
)
SELECT club_id, client_id, min(dt) AS first_bill, max(dt) AS last_bill, count(*) AS bill_count,
       coalesce(sum(total_payment_amount), 0)::DECIMAL(28, 2) AS spend
FROM numbered
GROUP BY club_id, client_id, session_no
