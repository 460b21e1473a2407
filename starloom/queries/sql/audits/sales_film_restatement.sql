SELECT film_title, amount AS history_amount, upsert_amount,
       (coalesce(upsert_amount, 0) - coalesce(amount, 0))::DECIMAL(18, 2) AS difference
FROM (${sales_by_film})
FULL JOIN (SELECT title AS film_title, sum(amount)::DECIMAL(18, 2) AS upsert_amount
           FROM (${upsert_payment_facts}) GROUP BY title) USING (film_title)
