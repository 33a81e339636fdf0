WITH RECURSIVE items AS (
    SELECT *, max(basket) OVER () AS all_baskets FROM ({{basket_items}})
), contained (basket, all_baskets, members) AS (
    SELECT basket, all_baskets, [product_id] FROM items
    UNION ALL
    SELECT c.basket, c.all_baskets, list_append(c.members, i.product_id)
    FROM contained c JOIN items i ON i.basket = c.basket AND i.product_id > c.members[-1]
    QUALIFY count(*) OVER (PARTITION BY c.members, i.product_id)
            >= greatest(5, c.all_baskets / 1000)
)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / all_baskets AS support
FROM contained
WHERE len(members) > 1
GROUP BY members, all_baskets
