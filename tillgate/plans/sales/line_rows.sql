SELECT sale_id, dt, club_id, product_id, "count", discount, price, total_piece, line_no
FROM ({{document_items}})
WHERE feed = 'sales'
