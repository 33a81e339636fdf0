WITH {{sales_after_load}},
all_visits AS (FROM total_visits UNION ALL FROM ({{visits_daily_load}})),
all_clients AS (FROM total_clients UNION ALL FROM ({{clients_daily_load}}))
FROM (
    WITH bill_lines AS (FROM all_lines), refunds AS (FROM all_refunds),
         products AS (FROM all_products), total_visits AS (FROM all_visits),
         total_clients AS (FROM all_clients)
    FROM ({{weekly_scorecard}})
)
