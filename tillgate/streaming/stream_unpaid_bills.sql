SELECT b.*, count(p.sale_id) AS payment_count,
       coalesce(sum(p.payment_amount), 0)::DECIMAL(28, 2) AS paid
FROM (SELECT DISTINCT club_id, sale_id, dt, total_payment_amount FROM bills WHERE dt IS NOT NULL) b
LEFT JOIN (SELECT DISTINCT * FROM payments) p
       ON p.club_id = b.club_id AND p.sale_id = b.sale_id
      AND p.dt_payment BETWEEN b.dt AND b.dt + INTERVAL 30 MINUTE
GROUP BY b.club_id, b.sale_id, b.dt, b.total_payment_amount
HAVING paid < b.total_payment_amount
