SELECT rental_id, rental_date_fk, return_date_fk FROM (${dated_rentals})
