SELECT title AS film_title, sum(amount)::DECIMAL(18, 2) AS amount
FROM (${history_payment_facts})
GROUP BY title
