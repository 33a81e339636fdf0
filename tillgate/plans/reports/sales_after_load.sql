-- Common table expressions: the sales tables as the daily load leaves them.
documents AS ({{new_documents}}),
all_lines AS (FROM bill_lines UNION ALL {{line_rows}}),
all_refunds AS (FROM refunds UNION ALL {{refund_rows}}),
all_products AS (FROM products UNION ALL {{product_rows}})
