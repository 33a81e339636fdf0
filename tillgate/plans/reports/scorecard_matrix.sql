WITH card AS (
    SELECT club_id, week_label, row_number() OVER (PARTITION BY club_id ORDER BY week) AS column_no,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (club_id, week, week_label)))) AS metrics
    FROM ({{weekly_scorecard}})
), cells AS (
    SELECT *, unnest(json_keys(metrics)) AS metric,
           generate_subscripts(json_keys(metrics), 1) AS row_no
    FROM card
)
SELECT club_id, row_no::INTEGER AS row_no, metric, column_no::INTEGER AS column_no, week_label,
       (metrics ->> metric)::DOUBLE AS value
FROM cells
