WITH documents AS ({{all_documents}})
{{line_rows}}
