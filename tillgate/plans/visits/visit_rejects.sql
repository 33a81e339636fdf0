SELECT visit_id, club_id, client_id, visit_date, date_of_arrival, date_of_departure,
       coalesce(j.reason, 'future') AS reason
FROM ({{judged_export}}) j
WHERE j.reason IS NOT NULL OR dt_entry > TIMESTAMP '2025-09-15 00:00:00'
