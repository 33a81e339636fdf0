WITH daily AS (
    SELECT club_id, date, sum(sold - returned) AS amount FROM ({{money_movements}}) GROUP BY ALL
), calendar AS (
    SELECT club_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily
    GROUP BY club_id
), days AS (
    SELECT club_id, date, coalesce(amount, 0)::DECIMAL(28, 2) AS net
    FROM calendar LEFT JOIN daily USING (club_id, date)
)
SELECT d.*,
       (sum(d.net) OVER (PARTITION BY d.club_id ORDER BY d.date ROWS 6 PRECEDING))
           ::DECIMAL(28, 2) AS net_7_days,
       (sum(d.net) OVER (PARTITION BY d.club_id, date_trunc('month', d.date) ORDER BY d.date))
           ::DECIMAL(28, 2) AS month_to_date,
       y.net AS net_year_ago,
       CASE WHEN y.net > 0 THEN (d.net - y.net)::DOUBLE / y.net END AS growth
FROM days d LEFT JOIN days y ON y.club_id = d.club_id AND y.date = d.date - 364
