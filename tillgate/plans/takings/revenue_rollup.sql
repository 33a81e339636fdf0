WITH moved AS (
    SELECT m.*, coalesce(c.region, 'unknown') AS area
    FROM ({{attributed_movements}}) m LEFT JOIN clubs c USING (club_id)
)
SELECT month,
       CASE grouping(area, m.club_id, m.category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'club' WHEN 3 THEN 'region' ELSE 'chain' END AS level,
       coalesce(area, '*') AS region, coalesce(m.club_id, '*') AS club_id,
       coalesce(m.category, '*') AS category,
       sum(sold)::DECIMAL(28, 2) AS gross, sum(discount)::DECIMAL(28, 2) AS discounts,
       sum(returned)::DECIMAL(28, 2) AS refunded,
       count(DISTINCT [m.club_id, sale_id]) FILTER (is_sale) AS bill_count,
       sum(returned)::DOUBLE / nullif(sum(sold), 0) AS refund_rate
FROM moved m
GROUP BY month, ROLLUP (area, m.club_id, m.category)
