WITH RECURSIVE sent AS ({{sent_records}}), inside (feed, club_id, day, place, content) AS (
    SELECT feed, club_id, day, NULL::VARCHAR, record FROM sent
    UNION ALL
    SELECT feed, club_id, day,
           CASE json_type(content) WHEN 'ARRAY' THEN place || '[]'
                ELSE concat_ws('.', place, member.key) END,
           member.value
    FROM inside, json_each(content) AS member
    WHERE json_type(content) IN ('ARRAY', 'OBJECT')
)
SELECT feed, club_id, place AS path,
       CASE WHEN json_type(content) = 'VARCHAR' THEN 'string'
            WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(json_type(content), 'null')) END AS json_type,
       count(*) AS occurrences, min(day) AS first_day, max(day) AS last_day, records
FROM inside
JOIN (SELECT feed, club_id, count(*) AS records FROM sent GROUP BY ALL) USING (feed, club_id)
WHERE place IS NOT NULL
GROUP BY ALL
