WITH variants AS (
    SELECT DISTINCT product_id, agent_name, agent_inn, title,
           CASE WHEN lower(division) LIKE '%пептид%' THEN 'Пептиды' ELSE division END AS division
    FROM products
), agreements AS (
    SELECT DISTINCT club_id, division, category AS tenant, revenue_share AS agreed_share
    FROM (SELECT DISTINCT division FROM variants), tenant_rules
    WHERE try(regexp_matches(division, pattern))
)
SELECT club_id, sale_id, l.dt, product_id, total_piece, division,
       CASE WHEN division = 'Бар' THEN 'Кафе' ELSE coalesce(tenant, division, 'unknown') END
           AS category,
       tenant IS NOT NULL OR category = 'Кафе' AS is_sub,
       coalesce(agreed_share, 100)::DECIMAL(5, 2) AS revenue_share
FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM bill_lines) l
LEFT JOIN (SELECT DISTINCT * FROM bills) USING (club_id, sale_id)
JOIN variants USING (product_id)
LEFT JOIN agreements USING (club_id, division)
