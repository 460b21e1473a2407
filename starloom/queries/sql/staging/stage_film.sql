SELECT * FROM film
