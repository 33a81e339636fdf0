WITH documents AS ({{all_documents}})
{{refund_rows}}
