-- Every object in a registered club's replies for the days through yesterday.
SELECT *
FROM (
    SELECT reply_id, feed, club_id, day, fetched_at, dt_open,
           generate_subscripts(elements, 1) AS place, unnest(elements) AS record
    FROM ({{opened_replies}}) JOIN clubs USING (club_id)
    WHERE day <= DATE '2025-09-14'
)
WHERE json_type(record) = 'OBJECT'
