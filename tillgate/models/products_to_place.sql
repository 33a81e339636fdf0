SELECT product_id, title, division
FROM ({{latest_sightings}})
WHERE division IS NULL OR last_seen IS NULL OR last_seen >= DATE '2025-06-01'
