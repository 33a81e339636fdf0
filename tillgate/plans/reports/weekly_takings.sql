-- The daily reports "own" and "tenant" by club and week; null where there is no row to sum.
SELECT club_id, date_trunc('week', date)::DATE AS week,
       sum(with_refunds) AS own_net, sum(sub_revenue) AS commission, sum(sum_pay) AS turnover,
       sum(sum_pay) FILTER (category = 'Кафе') AS cafe,
       sum(sum_pay) FILTER (category = 'Массаж') AS massage,
       sum(sum_pay) FILTER (category = 'Лавка') AS shop,
       sum(sum_pay) FILTER (category = 'Фотоуголок') AS photo,
       sum(sum_pay) FILTER (category = 'Соляная комната') AS salt,
       sum(sum_pay) FILTER (category = 'Смузи-бар') AS smoothie,
       sum(sum_pay) FILTER (category = 'Банщики') AS steam,
       sum(sum_pay) FILTER (category = 'Маникюр') AS nails,
       sum(sum_pay) FILTER (category = 'Игротека') AS games,
       sum(sum_pay) FILTER (category = 'Школа плав.') AS swim
FROM (SELECT club_id, date, with_refunds FROM own UNION ALL BY NAME FROM tenant)
GROUP BY 1, 2
