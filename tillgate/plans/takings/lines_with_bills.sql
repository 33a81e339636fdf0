SELECT club_id, sale_id, line_no, l.dt AS dt_sales, product_id, "count", discount, price,
       total_piece, client_id, b.dt AS dt_bill, total_discount, total_payment_amount
FROM (SELECT DISTINCT * FROM bill_lines) l
LEFT JOIN (SELECT DISTINCT * FROM bills) b USING (club_id, sale_id)
