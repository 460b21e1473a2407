SELECT rental_id, rental_date, payment_id, amount FROM rental LEFT JOIN payment USING (rental_id)
