WITH sold_items AS ({{money_movements}})
FROM ({{attributed_items}})
