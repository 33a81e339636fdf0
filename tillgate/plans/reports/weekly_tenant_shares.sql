WITH weekly AS (
    SELECT club_id, date_trunc('week', date)::DATE AS week, category,
           sum(sum_pay)::DECIMAL(28, 2) AS turnover
    FROM ({{tenant_revenue_daily}})
    GROUP BY ALL
)
SELECT *, (sum(turnover) OVER (PARTITION BY club_id, week))::DECIMAL(28, 2) AS week_turnover,
       100 * turnover::DOUBLE / nullif(week_turnover, 0) AS share
FROM weekly
