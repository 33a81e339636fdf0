WITH marks AS (FROM ({{resume_points}}) WHERE feed = 'visits'),
batch AS (
    SELECT DISTINCT v.* EXCLUDE (reply_id, place, day, stated_club_id), m.last_day
    FROM ({{landed_visits}}) v JOIN marks m ON m.club_id = v.club_id AND v.day >= m.resume_day
), corrections AS (FROM visit_patches WHERE false)
FROM ({{judged_visits}})
