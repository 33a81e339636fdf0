SELECT product_id,
       CASE WHEN lower(division) LIKE '%пептид%' THEN 'Пептиды' ELSE division END AS division
FROM ({{latest_sightings}})
