WITH pool AS (FROM products UNION ALL FROM ({{products_full_load}})),
winners AS (WITH products AS (FROM pool) {{latest_sightings}})
SELECT w.*,
       CASE WHEN s.product_id IS NULL THEN 'inserted'
            WHEN [w.division, w.agent_name, w.agent_inn, w.title]
                 IS DISTINCT FROM [s.division, s.agent_name, s.agent_inn, s.title] THEN 'changed'
            ELSE 'kept' END AS action
FROM winners w LEFT JOIN ({{latest_sightings}}) s ON s.product_id = w.product_id
