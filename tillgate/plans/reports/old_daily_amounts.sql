-- Sales, their total by month name and refunds, as the old reports counted them.
WITH sightings AS (
    SELECT product_id,
           CASE WHEN lower(division) LIKE '%пептид%' THEN 'Пептиды' ELSE division END AS division
    FROM products
), categorised_refunds AS (
    SELECT club_id, dt_refund::DATE AS date, total_payment_amount,
           coalesce((SELECT arg_max(t.category, t.rule_order) FROM tenant_rules t
                     WHERE t.club_id = r.club_id AND try(regexp_matches(division, t.pattern))),
                    division, 'unknown') AS category
    FROM refunds r LEFT JOIN sightings USING (product_id)
), sales AS (
    SELECT club_id, dt::DATE AS date, category, is_sub, coalesce(sum(total_piece), 0) AS sold
    FROM ({{attributed_lines_compat}})
    WHERE dt IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(sold) OVER (PARTITION BY club_id, category, is_sub, monthname(date)) AS month_sold,
       (SELECT coalesce(sum(total_payment_amount), 0) FROM categorised_refunds r
        WHERE r.club_id = s.club_id AND r.date = s.date AND r.category = s.category) AS returned
FROM sales s
