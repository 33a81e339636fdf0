WITH cards AS (SELECT DISTINCT client_id, true AS found FROM total_clients),
goods AS (SELECT DISTINCT product_id, true AS found FROM products),
sales AS (SELECT DISTINCT club_id, sale_id, true AS found FROM bills),
checks (table_name, check_name, total_rows, passed_rows) AS (
    SELECT 'total_visits', 'repeated', count(*), count(DISTINCT t) FROM total_visits t
    UNION ALL SELECT 'total_clients', 'repeated', count(*), count(DISTINCT t) FROM total_clients t
    UNION ALL SELECT 'bills', 'repeated', count(*), count(DISTINCT t) FROM bills t
    UNION ALL SELECT 'bill_lines', 'repeated', count(*), count(DISTINCT t) FROM bill_lines t
    UNION ALL SELECT 'payments', 'repeated', count(*), count(DISTINCT t) FROM payments t
    UNION ALL SELECT 'products', 'repeated', count(*), count(DISTINCT t) FROM products t
    UNION ALL SELECT 'refunds', 'repeated', count(*), count(DISTINCT t) FROM refunds t
    UNION ALL SELECT 'total_visits', 'unknown_client', count(*), count(found)
              FROM total_visits LEFT JOIN cards ON client_id = id_client
    UNION ALL SELECT 'bills', 'unknown_client', count(*), count(found)
              FROM bills LEFT JOIN cards USING (client_id)
    UNION ALL SELECT 'bill_lines', 'unknown_product', count(*), count(found)
              FROM bill_lines LEFT JOIN goods USING (product_id)
    UNION ALL SELECT 'refunds', 'unknown_product', count(*), count(found)
              FROM refunds LEFT JOIN goods USING (product_id)
    UNION ALL SELECT 'bill_lines', 'unknown_bill', count(*), count(found)
              FROM bill_lines LEFT JOIN sales USING (club_id, sale_id)
    UNION ALL SELECT 'payments', 'unknown_bill', count(*), count(found)
              FROM payments LEFT JOIN sales USING (club_id, sale_id)
    UNION ALL SELECT 'refunds', 'unknown_bill', count(*), count(found)
              FROM refunds LEFT JOIN sales USING (club_id, sale_id)
    UNION ALL SELECT 'total_visits', 'unknown_club', count(*), count(club_id)
              FROM total_visits LEFT JOIN clubs ON club_id = id_club
    UNION ALL SELECT 'total_visits', 'bad_duration', count(*),
                     count(*) FILTER (duration BETWEEN 1 AND 1000)
              FROM total_visits
)
SELECT table_name, check_name, total_rows, total_rows - passed_rows AS failed_rows
FROM checks
