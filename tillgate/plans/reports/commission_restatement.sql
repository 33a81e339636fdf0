WITH sides AS (
    SELECT *, true AS published FROM ({{tenant_revenue_daily_compat}})
    UNION ALL
    SELECT *, false FROM ({{tenant_revenue_daily}})
)
SELECT club_id, date_trunc('month', date)::DATE AS month, category,
       sum(if(published, sum_pay, 0))::DECIMAL(28, 2) AS published_turnover,
       sum(if(published, 0, sum_pay))::DECIMAL(28, 2) AS corrected_turnover,
       sum(if(published, sub_revenue, 0))::DECIMAL(28, 6) AS published_commission,
       sum(if(published, 0, sub_revenue))::DECIMAL(28, 6) AS corrected_commission,
       sum(if(published, -sub_revenue, sub_revenue))::DECIMAL(28, 6) AS difference
FROM sides
GROUP BY 1, 2, 3
