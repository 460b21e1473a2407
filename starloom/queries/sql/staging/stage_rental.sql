SELECT * FROM rental
