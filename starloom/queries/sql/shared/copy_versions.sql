SELECT state.inventory_id, film.film_id, title, rental_duration, rental_rate, length, rating,
       version.* EXCLUDE (dimension, natural_id)
FROM (${versions}) AS version
JOIN (${copy_states}) AS state ON inventory_id = natural_id AND state.load_no = version.load_no
JOIN film ON film.film_id = state.film_id
WHERE dimension = 'inventory'
