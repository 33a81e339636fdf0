WITH judged AS (
    SELECT reply_id, feed, club_id, day, status,
           CASE WHEN status <> 200 THEN 'failed'
                WHEN elements IS NULL THEN 'malformed'
                WHEN len(elements) = 0 AND feed <> 'visits' THEN 'empty' END AS reason
    FROM ({{opened_replies}})
)
SELECT *, EXISTS (
           SELECT 1 FROM judged later
           WHERE later.reason IS NULL AND later.reply_id > j.reply_id
             AND later.feed = j.feed AND later.club_id = j.club_id AND later.day = j.day
       ) AS recovered
FROM judged j
WHERE reason IS NOT NULL
