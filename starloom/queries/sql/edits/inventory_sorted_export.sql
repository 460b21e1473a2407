SELECT *, row_number() OVER (ORDER BY inventory_id) AS position FROM inventory
