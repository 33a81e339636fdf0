WITH kept AS (FROM ({{judged_export}}) WHERE reason IS NULL)
{{client_rows}}
