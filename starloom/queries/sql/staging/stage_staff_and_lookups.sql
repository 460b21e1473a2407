SELECT staff_id, first_name, last_name, staff.store_id, store.address_id, address.address, district,
       address.city_id, city.city AS city_name
FROM staff
LEFT JOIN store ON store.store_id = staff.store_id
LEFT JOIN address ON address.address_id = store.address_id
LEFT JOIN city ON city.city_id = address.city_id
