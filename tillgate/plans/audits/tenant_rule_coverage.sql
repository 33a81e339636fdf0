WITH lines AS (
    SELECT row_number() OVER () AS line_id, club_id, division, total_piece
    FROM (SELECT DISTINCT * FROM bill_lines) JOIN ({{product_divisions}}) USING (product_id)
), hits AS (
    SELECT l.*, r.rule_order, r.rule_order = max(r.rule_order) OVER (PARTITION BY line_id) AS won
    FROM lines l
    JOIN tenant_rules r ON r.club_id = l.club_id AND try(regexp_matches(l.division, r.pattern))
), rules AS (
    SELECT *, count(DISTINCT revenue_share) OVER (PARTITION BY club_id, category) > 1
              AS share_conflict
    FROM tenant_rules
)
SELECT club_id, rule_order, category, count(line_id) AS matched_lines,
       count(DISTINCT division) AS matched_divisions, min(division) AS sub_name,
       count(*) FILTER (won) AS won_lines,
       coalesce(sum(total_piece) FILTER (won), 0)::DECIMAL(28, 2) AS won_amount, share_conflict
FROM rules LEFT JOIN hits USING (club_id, rule_order)
GROUP BY ALL
