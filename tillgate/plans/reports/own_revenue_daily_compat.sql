SELECT club_id, date, category,
       (sold - returned)::DECIMAL(28, 2) AS with_refunds,
       (month_sold - returned)::DECIMAL(28, 2) AS month_with_refunds,
       sold::DECIMAL(28, 2) AS sum_pay, month_sold::DECIMAL(28, 2) AS sum_pay_month,
       returned::DECIMAL(28, 2) AS total_payment_amount,
       monthname(date) AS month_name, date::TIMESTAMP AS dt
FROM ({{old_daily_amounts}})
WHERE NOT is_sub
