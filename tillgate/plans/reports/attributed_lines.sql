WITH sold_items AS (
    SELECT club_id, sale_id, line_no, dt, product_id, total_piece
    FROM (SELECT DISTINCT * FROM bill_lines)
)
FROM ({{attributed_items}})
