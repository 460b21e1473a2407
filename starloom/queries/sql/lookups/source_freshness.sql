SELECT 'film' AS table_name, max(last_update) AS last_update FROM film
UNION ALL SELECT 'inventory', max(last_update) FROM inventory
UNION ALL SELECT 'payment', max(last_update) FROM payment
UNION ALL SELECT 'staff', max(last_update) FROM staff
