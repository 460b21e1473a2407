SELECT staff_id, date_trunc('month', time)::DATE AS month_start,
       count(*) FILTER (kind = 'rental') AS rental_count,
       count(*) FILTER (kind = 'payment') AS payment_count,
       sum(amount)::DECIMAL(18, 2) AS amount, count(DISTINCT customer_id) AS customer_count
FROM (SELECT 'payment' AS kind, staff_id, customer_id, payment_date AS time, amount FROM payment
      UNION ALL SELECT 'rental', staff_id, customer_id, rental_date, 0 FROM rental)
GROUP BY ALL
