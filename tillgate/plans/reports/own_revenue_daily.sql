SELECT club_id, date, category,
       sum(sold - returned)::DECIMAL(28, 2) AS with_refunds,
       (sum(sum(sold - returned)) OVER whole_month)::DECIMAL(28, 2) AS month_with_refunds,
       sum(sold)::DECIMAL(28, 2) AS sum_pay,
       (sum(sum(sold)) OVER whole_month)::DECIMAL(28, 2) AS sum_pay_month,
       sum(returned)::DECIMAL(28, 2) AS total_payment_amount,
       monthname(date) AS month_name, date::TIMESTAMP AS dt
FROM ({{attributed_movements}})
WHERE NOT is_sub
GROUP BY club_id, month, date, category
WINDOW whole_month AS (PARTITION BY club_id, category, month)
