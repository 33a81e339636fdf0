SELECT id_client, count(*) AS visits, avg(duration) AS mean_minutes,
       count(*) FILTER (isodow(dt_entry) >= 6) / count(*) AS weekend_share,
       count(*) FILTER (type_visit = 'season') / count(*) AS pass_share
FROM ({{typed_visits}})
WHERE id_client IS NOT NULL
GROUP BY id_client
