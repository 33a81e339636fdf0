SELECT feed, club_id, day, count(*) AS replies, count(*) FILTER (status <> 200) AS failed,
       count(*) FILTER (status = 200 AND elements IS NULL) AS malformed,
       coalesce(sum(len(elements)), 0)::BIGINT AS records, arg_max(status, reply_id) AS last_status
FROM ({{opened_replies}})
GROUP BY feed, club_id, day
