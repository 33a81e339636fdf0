WITH documents AS (
    FROM ({{all_documents}})
    WHERE club_id = (SELECT club_id FROM clubs ORDER BY dt_open, club_id LIMIT 1)
), sales AS (
    FROM documents WHERE feed = 'sales'
), returns AS (
    SELECT own_club_id AS club_id, document_id AS refund_id FROM documents WHERE feed = 'refunds'
), stored (table_name, club_id, moment, amount, is_reloaded) AS (
    SELECT 'bills', club_id, dt, total_payment_amount, false
    FROM bills ANTI JOIN sales USING (club_id, sale_id)
    UNION ALL
    SELECT 'bills', club_id, dt, total_payment_amount, true FROM sales
    UNION ALL
    SELECT 'bill_lines', club_id, dt, total_piece, false
    FROM bill_lines ANTI JOIN sales USING (club_id, sale_id)
    UNION ALL
    SELECT 'bill_lines', club_id, dt, total_piece, true FROM ({{line_rows}})
    UNION ALL
    SELECT 'payments', club_id, dt_payment, payment_amount, false
    FROM payments ANTI JOIN sales USING (club_id, sale_id)
    UNION ALL
    SELECT 'payments', club_id, dt_payment, payment_amount, true FROM ({{payment_rows}})
    UNION ALL
    SELECT 'refunds', club_id, dt_refund, total_piece, false
    FROM refunds ANTI JOIN returns USING (club_id, refund_id)
    UNION ALL
    SELECT 'refunds', club_id, dt_refund, total_piece, true FROM ({{refund_rows}})
    UNION ALL
    SELECT 'products', '', last_seen, 0, false FROM products
    UNION ALL
    SELECT 'products', '', last_seen, 0, true FROM (FROM ({{product_rows}}) EXCEPT FROM products)
)
SELECT table_name, club_id, coalesce(strftime(moment, '%Y-%m'), 'none') AS month,
       count(*) AS stored_rows, count(*) FILTER (is_reloaded) AS reloaded_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM stored
GROUP BY 1, 2, 3
