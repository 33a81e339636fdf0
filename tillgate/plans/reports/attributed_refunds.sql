WITH sold_items AS (
    SELECT club_id, refund_id, sale_id, line_no, dt_refund, product_id, total_piece
    FROM (SELECT DISTINCT * FROM refunds)
)
FROM ({{attributed_items}})
