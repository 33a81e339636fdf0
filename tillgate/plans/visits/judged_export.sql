WITH batch AS (FROM raw_visits), corrections AS (FROM visit_patches)
FROM ({{judged_visits}})
