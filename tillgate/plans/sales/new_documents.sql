-- The documents that the daily load appends.
WITH chosen AS (
    SELECT r.*
    FROM ({{landed_records}}) r
    JOIN ({{resume_points}}) m ON m.club_id = r.club_id AND m.feed = 'sales'
    WHERE r.feed <> 'visits' AND r.day >= m.resume_day
)
FROM ({{latest_documents}}) d
WHERE NOT EXISTS (
    SELECT 1 FROM bills b
    WHERE d.feed = 'sales' AND b.club_id = d.club_id AND b.sale_id = d.document_id
) AND NOT EXISTS (
    SELECT 1 FROM refunds r
    WHERE d.feed = 'refunds' AND r.club_id = d.own_club_id AND r.refund_id = d.document_id
)
