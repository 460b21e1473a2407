SELECT rental_id, rental_fact_amount, payment_fact_amount,
       (coalesce(rental_fact_amount, 0) - coalesce(payment_fact_amount, 0))::DECIMAL(18, 2)
           AS difference
FROM (SELECT rental_id, sum(amount)::DECIMAL(18, 2) AS rental_fact_amount
      FROM (${fact_rental_pit}) GROUP BY rental_id)
FULL JOIN (SELECT rental_id, sum(amount)::DECIMAL(18, 2) AS payment_fact_amount
           FROM (${history_payment_facts}) GROUP BY rental_id) USING (rental_id)
WHERE difference <> 0
