WITH ranked AS (
    SELECT club_id, month, product_id, sum(sold - returned)::DECIMAL(28, 2) AS net,
           sum(units)::DECIMAL(18, 3) AS quantity,
           row_number() OVER (PARTITION BY club_id, month ORDER BY net DESC, product_id) AS place
    FROM ({{money_movements}})
    WHERE product_id IS NOT NULL
    GROUP BY club_id, month, product_id
    HAVING bool_or(is_sale)
)
SELECT club_id, month, place::INTEGER AS place, product_id,
       (SELECT title FROM products p WHERE p.product_id = r.product_id
        ORDER BY last_seen DESC NULLS LAST, title DESC NULLS LAST LIMIT 1) AS title,
       net, quantity
FROM ranked r
WHERE place <= 10
