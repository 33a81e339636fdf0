SELECT document_id AS refund_id, sale_id, client_id, dt AS dt_refund, total_discount,
       total_payment_amount, own_club_id AS club_id, product_id, "count", discount, price,
       total_piece, line_no
FROM ({{document_items}})
WHERE feed = 'refunds'
