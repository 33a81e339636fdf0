WITH visits AS (FROM ({{typed_visits}}) WHERE id_client IS NOT NULL),
firsts AS (
    FROM visits QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY dt_entry, id_club) = 1
), starters AS (
    SELECT f.id_club, f.dt_entry, count(v.id_client) > 0 AS came_back,
           min(v.dt_entry::DATE - f.dt_entry::DATE) FILTER (v.type_visit = 'season') AS days_to_pass
    FROM firsts f
    LEFT JOIN visits v ON v.id_client = f.id_client AND v.dt_entry > f.dt_entry
                      AND v.dt_entry::DATE <= f.dt_entry::DATE + 90
    WHERE NOT EXISTS (
        SELECT 1 FROM visits p
        WHERE p.id_client = f.id_client AND p.dt_entry = f.dt_entry AND p.type_visit = 'season'
    )
    GROUP BY f.id_client, f.id_club, f.dt_entry
)
SELECT id_club, date_trunc('month', dt_entry)::DATE AS month, count(*) AS starters,
       count(*) FILTER (came_back) AS returned, count(days_to_pass) AS converted,
       avg(days_to_pass) AS mean_days_to_pass
FROM starters
GROUP BY 1, 2
