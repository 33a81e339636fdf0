WITH moves AS (
    SELECT id_client, id_club AS from_club, lead(id_club) OVER journey AS to_club,
           (lead(dt_entry) OVER journey)::DATE - dt_entry::DATE AS days
    FROM (SELECT DISTINCT id_client, dt_entry, id_club FROM total_visits)
    WHERE id_client IS NOT NULL
    WINDOW journey AS (PARTITION BY id_client ORDER BY dt_entry, id_club)
)
SELECT from_club, to_club, count(*) AS moves, count(DISTINCT id_client) AS client_count,
       avg(days) AS mean_days, count(*) / sum(count(*)) OVER (PARTITION BY from_club) AS share
FROM moves
WHERE to_club IS NOT NULL
GROUP BY from_club, to_club
