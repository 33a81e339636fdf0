-- One row for each item of the sales and refunds in "documents".
SELECT *, item ->> '$.product.product_id' AS product_id,
       try_cast(item ->> 'count' AS DECIMAL(18, 3)) AS "count",
       try_cast(item ->> 'discount' AS DECIMAL(18, 2)) AS discount,
       try_cast(item ->> 'price' AS DECIMAL(18, 2)) AS price,
       try_cast(item ->> 'total' AS DECIMAL(18, 2)) AS total_piece
FROM (
    SELECT * EXCLUDE (items, settlements), unnest(items) AS item,
           (generate_subscripts(items, 1) - 1)::INTEGER AS line_no
    FROM documents
)
