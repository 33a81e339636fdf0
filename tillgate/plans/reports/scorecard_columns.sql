-- The weekly "figures" in the order of the sheet, with 0 for whatever is missing.
SELECT club_id, week, week || '/' || (week + 6) AS week_label,
       coalesce(revenue, 0)::DECIMAL(28, 6) AS total_revenue,
       0 AS expenses, 0 AS profit, 0 AS margin,
       coalesce(floor(floor(revenue)::BIGINT / nullif(visits, 0)), 0)::BIGINT AS average_bill,
       coalesce(visits, 0) AS visits,
       coalesce(client_base, 0)::BIGINT AS client_base,
       coalesce(client_growth, 0) AS client_growth,
       coalesce(hours, 0) AS hours,
       coalesce(hours_full, 0) AS hours_full,
       coalesce(hours_hourly, 0) AS hours_hourly,
       coalesce(hours_season, 0) AS hours_season,
       coalesce(shown_turnover, 0)::DECIMAL(28, 2) AS tenant_turnover,
       coalesce(cafe, 0)::DECIMAL(28, 2) AS turnover_cafe,
       coalesce(cafe / one_percent, 0) AS share_cafe,
       coalesce(massage, 0)::DECIMAL(28, 2) AS turnover_massage,
       coalesce(massage / one_percent, 0) AS share_massage,
       coalesce(shop, 0)::DECIMAL(28, 2) AS turnover_shop,
       coalesce(shop / one_percent, 0) AS share_shop,
       coalesce(photo, 0)::DECIMAL(28, 2) AS turnover_photo,
       coalesce(photo / one_percent, 0) AS share_photo,
       coalesce(salt, 0)::DECIMAL(28, 2) AS turnover_salt,
       coalesce(salt / one_percent, 0) AS share_salt,
       coalesce(smoothie, 0)::DECIMAL(28, 2) AS turnover_smoothie,
       coalesce(smoothie / one_percent, 0) AS share_smoothie,
       coalesce(steam, 0)::DECIMAL(28, 2) AS turnover_steam,
       coalesce(steam / one_percent, 0) AS share_steam,
       coalesce(nails, 0)::DECIMAL(28, 2) AS turnover_nails,
       coalesce(nails / one_percent, 0) AS share_nails,
       coalesce(games, 0)::DECIMAL(28, 2) AS turnover_games,
       coalesce(games / one_percent, 0) AS share_games,
       coalesce(swim, 0)::DECIMAL(28, 2) AS turnover_swim,
       coalesce(swim / one_percent, 0) AS share_swim
FROM (SELECT *, nullif(turnover, 0)::DOUBLE / 100 AS one_percent FROM figures)
