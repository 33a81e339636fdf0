WITH records (table_name, moment, amount, copies) AS (
    SELECT 'bills', dt, total_payment_amount, copies
    FROM (SELECT *, count(*) AS copies FROM bills GROUP BY ALL)
    UNION ALL
    SELECT 'bill_lines', dt, total_piece, copies
    FROM (SELECT *, count(*) AS copies FROM bill_lines GROUP BY ALL)
    UNION ALL
    SELECT 'payments', dt_payment, payment_amount, copies
    FROM (SELECT *, count(*) AS copies FROM payments GROUP BY ALL)
    UNION ALL
    SELECT 'products', last_seen, 0, copies
    FROM (SELECT *, count(*) AS copies FROM products GROUP BY ALL)
    UNION ALL
    SELECT 'refunds', dt_refund, total_piece, copies
    FROM (SELECT *, count(*) AS copies FROM refunds GROUP BY ALL)
)
SELECT table_name, coalesce(strftime(moment, '%Y-%m'), 'none') AS month,
       sum(copies)::BIGINT AS rows_read, count(*) AS rows_written,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM records
GROUP BY 1, 2
