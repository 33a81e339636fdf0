SELECT DISTINCT dense_rank() OVER (ORDER BY club_id, sale_id) AS basket, product_id
FROM bill_lines
WHERE product_id IS NOT NULL
