SELECT sale_id, client_id, dt, total_discount, total_payment_amount, club_id
FROM ({{all_documents}})
WHERE feed = 'sales'
