WITH stays AS (
    SELECT id_club, dt_entry, dt_exit,
           unnest(range(dt_entry::DATE::TIMESTAMP, dt_exit, INTERVAL 1 DAY)) AS midnight
    FROM total_visits
    WHERE dt_exit > dt_entry
), instants AS (
    SELECT DISTINCT id_club, midnight, greatest(dt_entry, midnight) AS peak_at FROM stays
)
SELECT id_club, midnight::DATE AS date, count(*) AS peak, peak_at
FROM instants JOIN stays USING (id_club, midnight)
WHERE dt_entry <= peak_at AND peak_at < dt_exit
GROUP BY id_club, midnight, peak_at
QUALIFY row_number() OVER (PARTITION BY id_club, midnight ORDER BY count(*) DESC, peak_at) = 1
