SELECT club_id, phone, count(*) FILTER (marked) AS marked_rows,
       count(*) FILTER (NOT marked) AS other_rows,
       count(DISTINCT client_id) FILTER (NOT marked) AS other_clients
FROM (
    SELECT *, coalesce(regexp_matches(lower(surname), 'тест|test'), false) AS marked FROM raw_visits
)
WHERE club_id IS NOT NULL AND phone <> ''
GROUP BY club_id, phone
HAVING bool_or(marked)
