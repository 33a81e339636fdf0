SELECT club_id, category, arg_max(revenue_share, rule_order) AS agreed_share
FROM tenant_rules
GROUP BY club_id, category
