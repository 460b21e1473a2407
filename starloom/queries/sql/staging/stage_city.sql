SELECT *, (SELECT count(*) FROM address WHERE address.city_id = city.city_id) AS addresses FROM city
