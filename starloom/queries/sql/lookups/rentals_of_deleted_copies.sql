SELECT rental_id, inventory_id, rental_date
FROM rental JOIN inventory USING (inventory_id)
WHERE deleted IS NOT NULL
