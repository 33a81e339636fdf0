-- The cleaned visits in "kept", in the layout of the visit table.
SELECT visit_id, club_id AS id_club, client_id AS id_client, dt_exit, dt_entry,
       (epoch_us(dt_exit) - epoch_us(dt_entry)) // 60000000 AS duration,
       nomenklature_name, nomenklature_id
FROM kept
