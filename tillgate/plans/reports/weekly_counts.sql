-- The visits in "counted" by club and week; each different newcomer is a new client.
SELECT id_club AS club_id, week, count(*) AS visits,
       floor(sum(duration) / 60)::BIGINT AS hours,
       floor(sum(if(type_visit = 'full', duration, 0)) / 60)::BIGINT AS hours_full,
       floor(sum(if(type_visit = 'hours', duration, 0)) / 60)::BIGINT AS hours_hourly,
       floor(sum(if(type_visit = 'season', duration, 0)) / 60)::BIGINT AS hours_season,
       count(DISTINCT newcomer) AS new_clients,
       (sum(count(DISTINCT newcomer)) OVER (PARTITION BY id_club ORDER BY week))::BIGINT
           AS client_base
FROM counted
GROUP BY id_club, week
