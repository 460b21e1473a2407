-- All columns but the surrogate key, whose values are free.
SELECT staff_id, first_name, last_name, address, district, city_name
FROM staff JOIN (${workplaces}) USING (store_id)
