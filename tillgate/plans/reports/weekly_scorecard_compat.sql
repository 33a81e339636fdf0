WITH own AS ({{own_revenue_daily_compat}}),
tenant AS ({{tenant_revenue_daily_compat}}),
counted AS (
    SELECT *, CASE WHEN dt_entry::DATE = first_contact THEN row_number() OVER () END AS newcomer
    FROM ({{reported_visits}}) JOIN total_clients ON client_id = id_client
    WHERE COLUMNS(* EXCLUDE (visit_id)) IS NOT NULL
), attendance AS (
    SELECT * REPLACE (CASE WHEN new_clients > 0 THEN visits END AS visits,
                      CASE WHEN new_clients > 0 THEN client_base END AS client_base)
    FROM ({{weekly_counts}})
), figures AS (
    SELECT *, own_net::DECIMAL(28, 6) + commission AS revenue,
           client_base - lag(client_base) OVER (PARTITION BY club_id ORDER BY week)
               AS client_growth,
           CASE WHEN cafe IS NOT NULL THEN turnover END AS shown_turnover
    FROM ({{weekly_takings}}) LEFT JOIN attendance USING (club_id, week)
    WHERE own_net IS NOT NULL
)
{{scorecard_columns}}
