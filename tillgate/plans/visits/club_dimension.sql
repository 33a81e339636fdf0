SELECT club_id AS id, club_name AS name, dt_open, region, time_open, time_close
FROM clubs
WHERE club_id IN (SELECT club_id FROM ({{judged_export}}) WHERE reason IS NULL)
