WITH own AS ({{own_revenue_daily}}),
tenant AS ({{tenant_revenue_daily}}),
figures AS (
    SELECT * REPLACE (sum(new_clients) OVER (PARTITION BY club_id ORDER BY week) AS client_base),
           coalesce(own_net, 0)::DECIMAL(28, 6) + coalesce(commission, 0) AS revenue,
           new_clients AS client_growth, turnover AS shown_turnover
    FROM ({{weekly_takings}}) FULL JOIN ({{weekly_visit_metrics}}) USING (club_id, week)
)
{{scorecard_columns}}
