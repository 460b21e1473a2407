SELECT 'inventory_edit' AS table_name, edit_id AS row_id, 'film_id' AS column_name
FROM inventory_edit WHERE edit_kind = 'insert' AND film_id IS NULL
UNION
SELECT 'inventory_edit', edit_id, 'store_id'
FROM inventory_edit WHERE edit_kind = 'insert' AND store_id IS NULL
UNION
SELECT 'inventory_edit', edit_id, 'inventory_id'
FROM inventory_edit WHERE edit_kind IN ('update', 'delete', 'restore') AND inventory_id IS NULL
UNION
SELECT 'dim_inventory', inventory_id, unnest(['title', 'rental_duration', 'rental_rate'])
FROM inventory ANTI JOIN film USING (film_id)
UNION
SELECT 'dim_staff', staff_id, unnest(['address', 'district'])
FROM (${stage_staff_and_lookups}) WHERE address IS NULL
UNION
SELECT 'dim_staff', staff_id, 'city_name' FROM (${stage_staff_and_lookups}) WHERE city_name IS NULL
