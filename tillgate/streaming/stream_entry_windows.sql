SELECT id_club,
       time_bucket(INTERVAL 15 MINUTE, dt_entry) - to_minutes(15 * back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS entries, count(*) FILTER (type_visit = 'season') AS pass_entries
FROM ({{typed_visits}}), range(4) quarters (back)
GROUP BY 1, 2
