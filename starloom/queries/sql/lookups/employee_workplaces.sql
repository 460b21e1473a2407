SELECT staff_id, store_id, address_id, address, city_id, city_name
FROM staff JOIN (${workplaces}) USING (store_id)
