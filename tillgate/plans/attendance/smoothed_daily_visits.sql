-- The effects rotate, so that the first is always that of the coming day.
WITH RECURSIVE days AS MATERIALIZED ({{daily_visit_counts}}),
first_week AS (
    SELECT *, avg(visits) OVER (PARTITION BY id_club) AS mean
    FROM (FROM days QUALIFY row_number() OVER (PARTITION BY id_club ORDER BY date) <= 7)
), steps (id_club, date, visits, expected, level, effects) AS (
    SELECT id_club, max(date), NULL::BIGINT, NULL::DOUBLE, mean, list(visits - mean ORDER BY date)
    FROM first_week
    GROUP BY id_club, mean
    UNION ALL
    SELECT d.id_club, d.date, d.visits, s.level + s.effects[1],
           s.level + 0.2 * (d.visits - s.level - s.effects[1]),
           list_append(s.effects[2:], s.effects[1] + 0.1 * (d.visits - s.level - s.effects[1]))
    FROM steps s JOIN days d ON d.id_club = s.id_club AND d.date = s.date + 1
)
SELECT id_club, date, visits, expected, level FROM steps WHERE visits IS NOT NULL
