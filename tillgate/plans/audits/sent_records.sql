-- Every object in the record array of a reply, for any club and day.
FROM (SELECT feed, club_id, day, unnest(elements) AS record FROM ({{opened_replies}}))
WHERE json_type(record) = 'OBJECT'
