WITH r AS (
    SELECT club_id, sale_id, product_id, count(DISTINCT refund_id) AS refund_count,
           coalesce(sum(total_piece), 0)::DECIMAL(28, 2) AS refunded, min(dt_refund)::DATE AS date
    FROM (SELECT DISTINCT * FROM refunds) GROUP BY ALL
), l AS (
    SELECT club_id, sale_id, product_id,
           coalesce(sum(total_piece), 0)::DECIMAL(28, 2) AS sold, min(dt)::DATE AS date
    FROM (SELECT DISTINCT * FROM bill_lines) GROUP BY ALL
)
SELECT r.* EXCLUDE (date), sold, (r.date - l.date)::INTEGER AS days_to_refund,
       CASE WHEN NOT EXISTS (
                SELECT 1 FROM bill_lines b WHERE b.club_id = r.club_id AND b.sale_id = r.sale_id
            ) THEN 'no_sale'
            WHEN sold IS NULL THEN 'not_on_bill'
            WHEN refunded > sold THEN 'over'
            WHEN refunded = sold THEN 'full'
            ELSE 'partial' END AS status
FROM r LEFT JOIN l USING (club_id, sale_id, product_id)
