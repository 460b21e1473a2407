SELECT rental_id, 'return_before_rental' AS finding FROM rental WHERE return_date < rental_date
UNION
SELECT rental_id, 'paid_before_rental'
FROM rental JOIN payment USING (rental_id) WHERE payment_date < rental_date
UNION
SELECT later.rental_id, 'copy_already_out'
FROM rental AS later JOIN rental AS earlier USING (inventory_id)
WHERE (earlier.rental_date, earlier.rental_id) < (later.rental_date, later.rental_id)
  AND (earlier.return_date IS NULL OR earlier.return_date > later.rental_date)
