WITH chosen AS (FROM ({{landed_records}}) WHERE feed <> 'visits' AND day >= dt_open)
{{latest_documents}}
