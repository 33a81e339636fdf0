SELECT sale_id, client_id, dt, total_discount, total_payment_amount, club_id, day AS feed_day,
       (fetched_at::DATE - day)::INTEGER AS days_late
FROM ({{passed_documents}}) ANTI JOIN bills USING (club_id, sale_id)
WHERE feed = 'sales'
