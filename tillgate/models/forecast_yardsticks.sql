SELECT id_club, DATE '2025-07-01' + ahead::INTEGER AS date,
       count(*) FILTER (dt_entry::DATE = DATE '2025-07-01' + ahead::INTEGER) AS actual,
       count(*) FILTER (dt_entry::DATE = DATE '2025-06-24' + ahead::INTEGER % 7) AS baseline
FROM total_visits, range(28) days (ahead)
GROUP BY id_club, ahead
HAVING min(dt_entry) < DATE '2025-07-01'
