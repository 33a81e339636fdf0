-- The rows of "sold_items" with their division, category, is_sub and share.
WITH matched AS (
    SELECT i.*, d.division,
           (SELECT arg_max(r.category, r.rule_order) FROM tenant_rules r
            WHERE r.club_id = i.club_id AND try(regexp_matches(d.division, r.pattern))) AS tenant
    FROM sold_items i LEFT JOIN ({{product_divisions}}) d ON d.product_id = i.product_id
), categorised AS (
    SELECT * EXCLUDE (tenant),
           CASE WHEN division = 'Бар' THEN 'Кафе' ELSE coalesce(tenant, division, 'unknown') END
               AS category,
           tenant IS NOT NULL OR category = 'Кафе' AS is_sub
    FROM matched
)
SELECT c.*, coalesce(CASE WHEN is_sub THEN agreed_share END, 100)::DECIMAL(5, 2) AS revenue_share
FROM categorised c LEFT JOIN ({{category_shares}}) USING (club_id, category)
