WITH kept AS (
    FROM ({{judged_export}}) WHERE reason IS NULL AND dt_entry <= TIMESTAMP '2025-09-15 00:00:00'
)
{{visit_rows}}
