WITH sightings AS (
    SELECT product_id, last_seen, coalesce(max(division), 'unknown') AS seen_in
    FROM products
    WHERE last_seen IS NOT NULL
    GROUP BY ALL
), ends AS (
    SELECT product_id, arg_min(seen_in, last_seen) AS oldest, arg_max(seen_in, last_seen) AS newest
    FROM sightings
    GROUP BY ALL
), booked AS (
    SELECT l.*, coalesce(newest, 'unknown') AS today,
           coalesce((SELECT arg_max(seen_in, last_seen) FROM sightings s
                     WHERE s.product_id = l.product_id AND s.last_seen <= l.dt),
                    oldest, 'unknown') AS division
    FROM (SELECT DISTINCT * FROM bill_lines WHERE dt IS NOT NULL) l
    LEFT JOIN ends USING (product_id)
)
SELECT club_id, date_trunc('month', dt)::DATE AS month, division, count(*) AS line_count,
       coalesce(sum(total_piece), 0)::DECIMAL(28, 2) AS gross,
       coalesce(sum(total_piece) FILTER (today <> division), 0)::DECIMAL(28, 2) AS moved_gross
FROM booked
GROUP BY ALL
