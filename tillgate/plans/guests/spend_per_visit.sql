WITH visits AS (
    SELECT DISTINCT id_club, id_client, dt_entry, dt_exit
    FROM total_visits
    WHERE id_client IS NOT NULL
), placed AS (
    SELECT v.*, b.sale_id, b.total_payment_amount
    FROM (SELECT *, row_number() OVER () AS bill_no FROM (SELECT DISTINCT * FROM bills)) b
    JOIN visits v ON v.id_club = b.club_id AND v.id_client = b.client_id
                 AND b.dt BETWEEN v.dt_entry - INTERVAL 15 MINUTE AND v.dt_exit
    QUALIFY row_number() OVER (PARTITION BY bill_no ORDER BY v.dt_entry DESC, v.dt_exit DESC) = 1
)
SELECT id_club, id_client, dt_entry, dt_exit, count(sale_id) AS bill_count,
       coalesce(sum(total_payment_amount), 0)::DECIMAL(28, 2) AS spend
FROM visits LEFT JOIN placed USING (id_club, id_client, dt_entry, dt_exit)
GROUP BY ALL
