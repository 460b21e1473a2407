SELECT inventory_id FROM inventory EXCEPT SELECT inventory_id FROM rental
