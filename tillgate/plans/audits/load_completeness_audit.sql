WITH landed AS (
    SELECT feed, club_id, day,
           coalesce(CASE feed WHEN 'refunds' THEN record ->> 'club_id' END, club_id) AS booked,
           record ->> (feed[:-2] || '_id') AS id, count(*) AS copies
    FROM ({{sent_records}})
    GROUP BY ALL
), fates (feed, booked, id, fate) AS (
    SELECT 'visits', id_club, visit_id, 'already_stored' FROM total_visits
    UNION SELECT 'sales', club_id, sale_id, 'already_stored' FROM bills
    UNION SELECT 'refunds', club_id, refund_id, 'already_stored' FROM refunds
    UNION SELECT 'visits', id_club, visit_id, 'loaded' FROM ({{visits_daily_load}})
    UNION SELECT kind || 's', club_id, document_id, 'loaded' FROM ({{sales_daily_load}})
)
SELECT feed, club_id, day, sum(copies)::BIGINT AS records,
       coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS without_id, count(id) AS documents,
       count(id) FILTER (fate = 'already_stored') AS already_stored,
       count(id) FILTER (fate = 'loaded') AS loaded, count(id) FILTER (fate IS NULL) AS missing
FROM landed
LEFT JOIN (SELECT feed, booked, id, min(fate) AS fate FROM fates GROUP BY ALL)
    USING (feed, booked, id)
GROUP BY ALL
