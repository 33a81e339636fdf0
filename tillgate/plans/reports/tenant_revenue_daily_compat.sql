SELECT club_id, date, category,
       ((sold - returned) * coalesce(agreed_share, 100) * 0.01)::DECIMAL(28, 6) AS sub_revenue,
       (sold - returned)::DECIMAL(28, 2) AS sum_pay,
       ((month_sold - returned) * coalesce(agreed_share, 100) * 0.01)::DECIMAL(28, 6)
           AS sub_revenue_month,
       (month_sold - returned)::DECIMAL(28, 2) AS sum_pay_month,
       returned::DECIMAL(28, 2) AS total_payment_amount,
       monthname(date) AS month_name, date::TIMESTAMP AS dt
FROM ({{old_daily_amounts}}) LEFT JOIN ({{category_shares}}) USING (club_id, category)
WHERE is_sub
