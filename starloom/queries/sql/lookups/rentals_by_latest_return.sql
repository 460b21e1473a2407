SELECT rental_id, return_date, rank() OVER (ORDER BY return_date DESC NULLS FIRST) AS position
FROM rental
