SELECT rental_id, rental_date, inventory_id FROM rental
