SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY amount DESC))::INT AS place
FROM (SELECT date_trunc('month', payment_date)::DATE AS month_start, title AS film_title,
             sum(amount)::DECIMAL(18, 2) AS amount
      FROM (${history_payment_facts})
      GROUP BY ALL)
QUALIFY place <= 10
