SELECT film_id, format('{} ({}, {})', title, release_year, rating) AS label FROM film
