SELECT rental_id, inventory_id, rental_date, version_no, title
FROM rental JOIN (${copy_versions}) USING (inventory_id)
WHERE rental_date BETWEEN starts AND ends
