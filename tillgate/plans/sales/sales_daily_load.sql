SELECT CASE WHEN feed = 'sales' THEN 'sale' ELSE 'refund' END AS kind,
       CASE WHEN feed = 'sales' THEN club_id ELSE own_club_id END AS club_id,
       document_id, dt, total_payment_amount AS total_amount,
       len(items) AS line_count,
       coalesce(list_sum([try_cast(i ->> 'total' AS DECIMAL(18, 2)) FOR i IN items]), 0)
           ::DECIMAL(28, 2) AS line_amount,
       len(paid) AS payment_count,
       coalesce(list_sum([try_cast(p ->> 'payment_amount' AS DECIMAL(18, 2)) FOR p IN paid]), 0)
           ::DECIMAL(28, 2) AS paid_amount
FROM (
    SELECT *, CASE WHEN feed = 'sales' THEN settlements ELSE [] END AS paid FROM ({{new_documents}})
)
WHERE feed = 'sales' OR len(items) > 0
