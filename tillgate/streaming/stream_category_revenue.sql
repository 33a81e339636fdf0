SELECT club_id, date, category, is_sub, sum(sold)::DECIMAL(28, 2) AS gross,
       sum(returned)::DECIMAL(28, 2) AS refunded,
       (sum(sold - returned) * revenue_share * 0.01)::DECIMAL(28, 6) AS club_revenue
FROM ({{attributed_movements}})
GROUP BY club_id, date, category, is_sub, revenue_share
