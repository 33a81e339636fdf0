WITH endpoints (resumes_with, feed, http_method, path) AS (
    VALUES ('visits', 'visits', 'POST', 'v1/'),
           ('sales', 'sales', 'GET', 'v3/purchase_history_new'),
           ('sales', 'refunds', 'GET', 'v3/refunds_history_new')
), days AS (
    SELECT club_id, feed AS resumes_with, resume_day + unnest(range(days_due))::INTEGER AS day
    FROM ({{resume_points}})
)
SELECT club_id, feed, day,
       strftime(day, '%Y-%m-%d 00:00 +03:00') AS start_text,
       strftime(day + 1, '%Y-%m-%d 00:00 +03:00') AS end_text,
       http_method, path
FROM days JOIN endpoints USING (resumes_with)
