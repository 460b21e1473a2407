SELECT payment_id, rental_id, amount, payment_date
FROM payment JOIN rental USING (rental_id)
WHERE rental_date <= payment_date AND payment_date <= return_date
