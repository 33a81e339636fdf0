WITH documents AS ({{all_documents}})
{{payment_rows}}
