-- The documents that were sent for days through their club's last loaded one.
WITH chosen AS (
    FROM ({{landed_records}}) r
    WHERE feed <> 'visits' AND day >= dt_open
      AND day <= (SELECT max(dt_payment)::DATE FROM payments p WHERE p.club_id = r.club_id)
)
{{latest_documents}}
