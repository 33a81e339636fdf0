-- The raw visits in "batch" with the first rule that drops each, apart from the final cut.
WITH timed AS ({{timed_visits}}),
screened AS (
    SELECT *,
           CASE WHEN time_close IS NULL THEN 'unknown_club'
                WHEN marked OR EXISTS (
                    SELECT 1 FROM timed o
                    WHERE o.marked AND o.club_id = t.club_id AND o.phone = t.phone AND o.phone <> ''
                ) THEN 'test_account'
                WHEN surname IS NULL OR name IS NULL THEN 'unnamed' END AS early_reason
    FROM timed t
)
SELECT *,
       CASE WHEN early_reason IS NOT NULL THEN early_reason
            WHEN NOT outlier AND EXISTS (
                SELECT 1 FROM screened o
                WHERE o.outlier AND o.early_reason IS NULL
                  AND o.club_id = s.club_id AND o.visit_id = s.visit_id
            ) THEN 'outlier_twin'
            WHEN dt_entry IS NULL THEN 'bad_entry'
            WHEN dt_exit IS NULL THEN 'bad_exit'
            WHEN visit_day IS NULL THEN 'bad_visit_date' END AS reason
FROM screened s
