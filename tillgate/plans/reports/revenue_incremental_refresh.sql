WITH {{sales_after_load}},
old_report AS ({{own_revenue_daily}}),
new_report AS (
    WITH bill_lines AS (FROM all_lines), refunds AS (FROM all_refunds),
         products AS (FROM all_products)
    FROM ({{own_revenue_daily}})
)
SELECT club_id, date, category,
       CASE WHEN o.dt IS NULL THEN 'inserted' WHEN n.dt IS NULL THEN 'deleted' ELSE 'updated' END
           AS action,
       o.with_refunds AS old_net, n.with_refunds AS new_net,
       o.month_with_refunds AS old_month_net, n.month_with_refunds AS new_month_net
FROM (FROM old_report EXCEPT FROM new_report) o
FULL JOIN (FROM new_report EXCEPT FROM old_report) n USING (club_id, date, category)
