WITH people AS (
    SELECT client_id, nullif(sex, '') AS stated_sex,
           CASE WHEN regexp_full_match(dt_birth[:10], '\d\d\.\d\d\.\d{4}')
                THEN try_strptime(dt_birth[:10], '%d.%m.%Y') END AS born
    FROM total_clients
    QUALIFY row_number() OVER (
        PARTITION BY client_id
        ORDER BY first_contact DESC, dt_birth DESC NULLS LAST, sex DESC NULLS LAST
    ) = 1
), aged AS (
    SELECT *, year(dt_entry) - year(born)
              - (strftime(dt_entry, '%m%d') < strftime(born, '%m%d'))::INTEGER AS years_old
    FROM total_visits LEFT JOIN people ON client_id = id_client
)
SELECT id_club, coalesce(stated_sex, 'unknown') AS sex,
       CASE WHEN years_old BETWEEN 0 AND 17 THEN '0-17'
            WHEN years_old BETWEEN 18 AND 29 THEN '18-29'
            WHEN years_old BETWEEN 30 AND 44 THEN '30-44'
            WHEN years_old BETWEEN 45 AND 59 THEN '45-59'
            WHEN years_old BETWEEN 60 AND 110 THEN '60-110'
            ELSE 'unknown' END AS age_band,
       count(*) AS visits, count(DISTINCT id_client) AS client_count,
       sum(duration)::BIGINT AS minutes
FROM aged
GROUP BY 1, 2, 3
