SELECT inventory_id, store_id, film_id, title FROM inventory JOIN film USING (film_id)
