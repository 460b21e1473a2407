SELECT paid.*, copy.inventory_id, copy.film_id, copy.title
FROM (${dated_payments}) AS paid, rental, (${dim_inventory_scd1}) AS copy
WHERE rental.rental_id = paid.rental_id
  AND copy.inventory_id = rental.inventory_id
  AND paid.staff_id IN (SELECT staff_id FROM (${dim_staff_rebuild}))
