-- The replies of the three feeds with the elements of their array, null if there is no array.
WITH replies AS (
    SELECT *,
           CASE WHEN status = 200 AND json_valid(body) THEN body END::JSON AS envelope,
           CASE WHEN feed = 'visits' THEN '$.Parameters' ELSE '$.data' END AS array_path
    FROM api_replies
    WHERE feed IN ('visits', 'sales', 'refunds')
)
SELECT reply_id, feed, club_id, day, status, fetched_at,
       CASE WHEN json_type(envelope, array_path) = 'ARRAY'
            THEN json_extract(json_extract(envelope, array_path), '$[*]') END AS elements
FROM replies
