-- The distinct, dated sale lines and refund lines.
SELECT club_id, product_id, dt::DATE AS date, date_trunc('month', dt)::DATE AS month,
       true AS is_sale, sale_id, coalesce(total_piece, 0) AS sold, 0 AS returned,
       coalesce(discount, 0) AS discount, coalesce("count", 0) AS units
FROM (SELECT DISTINCT * FROM bill_lines)
WHERE dt IS NOT NULL
UNION ALL
SELECT club_id, product_id, dt_refund::DATE, date_trunc('month', dt_refund)::DATE,
       false, NULL, 0, coalesce(total_piece, 0), 0, 0
FROM (SELECT DISTINCT * FROM refunds)
WHERE dt_refund IS NOT NULL
