SELECT film_id, title, length, rank() OVER (ORDER BY length NULLS LAST) AS position FROM film
