SELECT id_client, count(*) AS visits, sum(duration)::BIGINT AS minutes,
       count(DISTINCT id_club) AS club_count, min(dt_entry) AS first_entry,
       max(dt_entry) AS last_entry, last(id_club ORDER BY dt_entry, id_club) AS last_club
FROM total_visits
WHERE id_client IS NOT NULL
GROUP BY id_client
