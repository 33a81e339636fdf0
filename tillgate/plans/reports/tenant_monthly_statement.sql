SELECT club_id, month, category, count(DISTINCT sale_id) AS bill_count,
       sum(sold)::DECIMAL(28, 2) AS gross, sum(returned)::DECIMAL(28, 2) AS refunded, revenue_share,
       (sum(sold - returned) * revenue_share * 0.01)::DECIMAL(28, 6) AS commission,
       (sum(sold - returned) * (100 - revenue_share) * 0.01)::DECIMAL(28, 6) AS payout
FROM ({{attributed_movements}})
WHERE is_sub
GROUP BY club_id, month, category, revenue_share
