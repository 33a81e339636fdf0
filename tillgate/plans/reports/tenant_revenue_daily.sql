SELECT club_id, date, category,
       (sum(sold - returned) * revenue_share * 0.01)::DECIMAL(28, 6) AS sub_revenue,
       sum(sold - returned)::DECIMAL(28, 2) AS sum_pay,
       (sum(sum(sold - returned)) OVER whole_month * revenue_share * 0.01)::DECIMAL(28, 6)
           AS sub_revenue_month,
       (sum(sum(sold - returned)) OVER whole_month)::DECIMAL(28, 2) AS sum_pay_month,
       sum(returned)::DECIMAL(28, 2) AS total_payment_amount,
       monthname(date) AS month_name, date::TIMESTAMP AS dt
FROM ({{attributed_movements}})
WHERE is_sub
GROUP BY club_id, month, date, category, revenue_share
WINDOW whole_month AS (PARTITION BY club_id, category, month)
