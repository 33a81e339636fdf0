SELECT product_id, item ->> '$.product.division' AS division,
       item ->> '$.product.agent_name' AS agent_name, item ->> '$.product.agent_inn' AS agent_inn,
       item ->> '$.product.title' AS title, max(dt) AS last_seen
FROM ({{document_items}})
WHERE feed = 'sales' AND product_id IS NOT NULL
GROUP BY ALL
