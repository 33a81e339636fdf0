SELECT club_id, agent_name, count(division) AS line_count
FROM (SELECT DISTINCT * FROM bill_lines) JOIN ({{latest_sightings}}) USING (product_id)
WHERE agent_inn IS NOT NULL AND agent_name IS NOT NULL
GROUP BY club_id, agent_name
