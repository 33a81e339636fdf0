SELECT id_client, count(*) AS recent_visits,
       (DATE '2025-05-01' - max(dt_entry)::DATE)::INTEGER AS days_since_last,
       NOT EXISTS (
           SELECT 1 FROM total_visits later
           WHERE later.id_client = v.id_client
             AND later.dt_entry::DATE BETWEEN DATE '2025-05-01' AND DATE '2025-06-29'
       ) AS churned
FROM total_visits v
WHERE id_client IS NOT NULL
  AND dt_entry::DATE BETWEEN DATE '2025-05-01' - 180 AND DATE '2025-04-30'
GROUP BY id_client
