WITH hours AS (
    SELECT id_club, dt_entry, dt_exit,
           unnest(range(date_trunc('hour', dt_entry), dt_exit, INTERVAL 1 HOUR)) AS hour_start
    FROM total_visits
    WHERE dt_exit > dt_entry
)
SELECT id_club, hour_start, count(*) AS present,
       count(*) FILTER (dt_entry >= hour_start) AS entries,
       sum(epoch_us(least(dt_exit, hour_start + INTERVAL 1 HOUR))
           - epoch_us(greatest(dt_entry, hour_start))) / 3600e6 AS mean_occupancy
FROM hours
GROUP BY id_club, hour_start
