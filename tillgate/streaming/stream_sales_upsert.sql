SELECT sale_id, client_id, dt, total_discount, total_payment_amount, club_id, reply_id,
       len(items) AS line_count, len(settlements) AS payment_count
FROM ({{all_documents}})
WHERE feed = 'sales'
