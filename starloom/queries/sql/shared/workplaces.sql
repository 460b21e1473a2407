SELECT store.store_id, address.*, city.city AS city_name
FROM store, address, city
WHERE store.address_id = address.address_id AND address.city_id = city.city_id
