WITH counted AS (
    SELECT *, CASE WHEN dt_entry::DATE = earliest_contact THEN id_client END AS newcomer
    FROM ({{reported_visits}})
)
{{weekly_counts}}
