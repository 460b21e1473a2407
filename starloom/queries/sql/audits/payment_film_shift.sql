WITH copy AS (${copy_versions})
SELECT DISTINCT payment_id, rented.film_id AS rented_film_id, credited.film_id AS credited_film_id,
       rental_id, amount::DECIMAL(18, 2) AS amount
FROM payment
JOIN rental USING (rental_id)
JOIN copy AS rented USING (inventory_id)
JOIN copy AS credited USING (inventory_id)
WHERE rental_date BETWEEN rented.starts AND rented.ends
  AND payment_date BETWEEN credited.starts AND credited.ends
  AND rented.film_id <> credited.film_id
