SELECT table_name, key_value, count(*) AS occurrences
FROM (SELECT 'film' AS table_name, film_id AS key_value FROM film
      UNION ALL SELECT 'inventory', inventory_id FROM inventory
      UNION ALL SELECT 'rental', rental_id FROM rental
      UNION ALL SELECT 'payment', payment_id FROM payment
      UNION ALL SELECT 'staff', staff_id FROM staff
      UNION ALL SELECT 'store', store_id FROM store
      UNION ALL SELECT 'address', address_id FROM address
      UNION ALL SELECT 'city', city_id FROM city
      UNION ALL SELECT 'inventory_edit', edit_id FROM inventory_edit)
GROUP BY table_name, key_value
HAVING count(*) > 1
