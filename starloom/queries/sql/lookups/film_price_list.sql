SELECT film_id, title AS film_title, rental_rate, rental_duration AS days_allowed,
       DATE '2023-01-03' AS valid_on
FROM film
