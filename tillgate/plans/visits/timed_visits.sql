-- The raw visits in "batch" with their times read, after the patches in "corrections".
WITH patched AS (
    SELECT b.*, c.time_close,
           coalesce((SELECT arg_max(p.date_of_arrival, p.seq) FROM corrections p
                     WHERE p.club_id = b.club_id AND p.visit_id = b.visit_id),
                    b.date_of_arrival) AS arrival,
           coalesce(lower(surname) LIKE '%тест%' OR lower(surname) LIKE '%test%', false) AS marked,
           coalesce(NOT isnan(duration_min) AND (duration_min > 1000 OR duration_min <= 0), false)
               AS outlier
    FROM batch b LEFT JOIN clubs c ON c.club_id = b.club_id
), parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d?:\d\d?')
             THEN try_strptime(t, '%d.%m.%Y %H:%M:%S') END
        FOR t IN [arrival, date_of_departure, visit_date, visit_date || ' 0:0:0']
    ] AS times
    FROM patched
)
SELECT * EXCLUDE (times), times[1] AS dt_entry,
       CASE WHEN NOT outlier THEN times[2]
            WHEN time_close = '00:00' THEN times[1]::DATE + INTERVAL 1 DAY
            ELSE times[1]::DATE + (time_close || ':00')::TIME END AS dt_exit,
       coalesce(times[3], times[4])::DATE AS visit_day
FROM parsed
