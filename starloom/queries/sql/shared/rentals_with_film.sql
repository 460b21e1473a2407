SELECT rental.*, store_id, film.*, rental_date + to_days(rental_duration::INT) AS due
FROM rental JOIN inventory USING (inventory_id) JOIN film ON film.film_id = inventory.film_id
