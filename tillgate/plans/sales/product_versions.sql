WITH kept AS (
    SELECT *, [division, agent_name, agent_inn, title] AS details
    FROM products
    WHERE last_seen IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, last_seen
        ORDER BY division DESC NULLS LAST, agent_name DESC NULLS LAST, agent_inn DESC NULLS LAST,
                 title DESC NULLS LAST
    ) = 1
), marked AS (
    SELECT *, lag(details) OVER (PARTITION BY product_id ORDER BY last_seen)
              IS DISTINCT FROM details AS opens
    FROM kept
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY product_id ORDER BY last_seen)::INTEGER
              AS version_no
    FROM marked
)
SELECT product_id, version_no, division, agent_name, agent_inn, title,
       min(last_seen) AS valid_from,
       lead(min(last_seen)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY product_id, version_no, division, agent_name, agent_inn, title
