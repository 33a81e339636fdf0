SELECT visit_id, id_club, dt_entry, nomenklature_name, duration
FROM total_visits
WHERE dt_entry >= DATE '2025-06-01'
