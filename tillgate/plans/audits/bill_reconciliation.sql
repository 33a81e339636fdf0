WITH b AS (
    SELECT club_id, sale_id, count(*) AS n, max(total_payment_amount) AS billed
    FROM (SELECT DISTINCT * FROM bills) GROUP BY ALL
), l AS (
    SELECT club_id, sale_id, sum(total_piece) AS amount
    FROM (SELECT DISTINCT * FROM bill_lines) GROUP BY ALL
), p AS (
    SELECT club_id, sale_id, sum(payment_amount) AS amount
    FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL
)
SELECT club_id, sale_id, coalesce(n, 0) AS headers, billed,
       coalesce(l.amount, 0)::DECIMAL(28, 2) AS line_amount,
       coalesce(p.amount, 0)::DECIMAL(28, 2) AS paid,
       CASE WHEN headers = 0 THEN 'no_header'
            WHEN headers > 1 THEN 'conflicting_headers'
            WHEN billed IS NULL THEN 'no_total'
            WHEN line_amount <> billed THEN 'lines_differ'
            WHEN paid < billed THEN 'underpaid'
            WHEN paid > billed THEN 'overpaid'
            ELSE 'ok' END AS status
FROM b FULL JOIN l USING (club_id, sale_id) FULL JOIN p USING (club_id, sale_id)
