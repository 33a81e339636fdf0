WITH documents AS ({{all_documents}})
{{product_rows}}
