-- All columns but the surrogate key, whose values are free.
SELECT rental_id, inventory_id, film_id, staff_id, rental_date_fk, return_date_fk, cnt, amount
FROM (${dated_rentals}) JOIN (${dim_inventory_scd1}) USING (inventory_id)
WHERE staff_id IN (SELECT staff_id FROM (${dim_staff_rebuild}))
