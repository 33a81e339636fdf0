WITH days AS ({{daily_visit_counts}}),
compared AS (
    SELECT d.id_club, d.date, d.visits, median(e.visits)::DOUBLE AS usual
    FROM days d JOIN days e
      ON e.id_club = d.id_club AND isodow(e.date) = isodow(d.date)
     AND e.date BETWEEN d.date - 56 AND d.date - 7
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT *, CASE WHEN visits < usual / 2 AND usual - visits >= 5 THEN 'low'
               WHEN visits > usual * 2 AND visits - usual >= 5 THEN 'high'
               ELSE 'normal' END AS flag
FROM compared
