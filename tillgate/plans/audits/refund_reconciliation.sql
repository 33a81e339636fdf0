SELECT own_club_id AS club_id, document_id AS refund_id, dt AS dt_refund,
       total_payment_amount AS total_amount, len(items) AS line_count,
       coalesce(list_sum([try_cast(i ->> 'total' AS DECIMAL(18, 2)) FOR i IN items]), 0)
           ::DECIMAL(28, 2) AS line_amount,
       (total_amount - line_amount)::DECIMAL(28, 2) AS unexplained
FROM ({{all_documents}})
WHERE feed = 'refunds'
