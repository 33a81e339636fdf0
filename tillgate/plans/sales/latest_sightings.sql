-- Each product's greatest row in "products".
FROM products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY last_seen DESC NULLS LAST, division DESC NULLS LAST, agent_name DESC NULLS LAST,
             agent_inn DESC NULLS LAST, title DESC NULLS LAST
) = 1
