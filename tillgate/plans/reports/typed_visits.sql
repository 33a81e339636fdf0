SELECT *, date_trunc('week', dt_entry)::DATE AS week,
       CASE WHEN lower(nomenklature_name) LIKE '%полный день%' THEN 'full'
            WHEN lower(nomenklature_name) LIKE '%абонемент%' THEN 'season'
            ELSE 'hours' END AS type_visit
FROM total_visits
