SELECT club_id, agent_name, agent_inn, category, count(*) AS line_count,
       coalesce(sum(total_piece), 0)::DECIMAL(28, 2) AS amount
FROM ({{attributed_lines}}) JOIN ({{latest_sightings}}) USING (product_id)
WHERE NOT is_sub AND agent_inn IS NOT NULL AND agent_name IS NOT NULL
GROUP BY ALL
