SELECT payment_id, rental_id, inventory_id, amount::DECIMAL(18, 2) AS amount,
       (payment_date::DATE - rental_date::DATE)::INT AS days_after
FROM payment JOIN rental USING (rental_id)
