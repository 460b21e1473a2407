SELECT inventory_id, ifnull(deleted, last_update) AS changed_at FROM inventory
