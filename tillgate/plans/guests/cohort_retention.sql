WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT client_id, date_trunc('month', min(first_contact))::DATE AS cohort
        FROM total_clients
        GROUP BY client_id
    )
)
SELECT cohort,
       date_diff('month', cohort, date_trunc('month', dt_entry)::DATE)::INTEGER AS months_since,
       cohort_size, count(DISTINCT client_id) AS active_clients,
       count(DISTINCT client_id) / cohort_size AS retention
FROM members JOIN total_visits ON id_client = client_id
WHERE dt_entry >= cohort
GROUP BY 1, 2, 3
