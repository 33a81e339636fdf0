WITH visits AS (
    SELECT DISTINCT id_club, id_client, dt_entry, dt_exit
    FROM total_visits
    WHERE id_client IS NOT NULL AND dt_exit > dt_entry
), marked AS (
    SELECT *, coalesce(dt_entry > INTERVAL 30 MINUTE + max(dt_exit) OVER (
               PARTITION BY id_club, id_client ORDER BY dt_entry, dt_exit
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS opens
    FROM visits
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY id_club, id_client ORDER BY dt_entry, dt_exit)
              AS stay
    FROM marked
)
SELECT id_club, id_client, min(dt_entry) AS stay_start, max(dt_exit) AS stay_end,
       count(*) AS visits,
       (epoch_us(max(dt_exit)) - epoch_us(min(dt_entry))) // 60000000 AS minutes
FROM numbered
GROUP BY id_club, id_client, stay
