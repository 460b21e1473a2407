SELECT column_name, checked, checked - fitting AS violations
FROM (
    SELECT 'sales_date.amount' AS column_name, count(*) AS checked,
           count(TRY_CAST(total AS DECIMAL(7, 2))) AS fitting
    FROM (SELECT sum(amount) AS total FROM payment GROUP BY payment_date::DATE)
    UNION ALL
    SELECT 'film.title', count(title), count(*) FILTER (length(title) <= 255) FROM film
    UNION ALL
    SELECT 'film.rating', count(rating), count(*) FILTER (length(rating) <= 10) FROM film
    UNION ALL
    SELECT 'staff.first_name', count(first_name), count(*) FILTER (length(first_name) <= 45)
    FROM staff
    UNION ALL
    SELECT 'staff.last_name', count(last_name), count(*) FILTER (length(last_name) <= 45) FROM staff
    UNION ALL
    SELECT 'address.address', count(address), count(*) FILTER (length(address) <= 50) FROM address
    UNION ALL
    SELECT 'address.district', count(district), count(*) FILTER (length(district) <= 20)
    FROM address
    UNION ALL
    SELECT 'city.city', count(city), count(*) FILTER (length(city) <= 50) FROM city
    UNION ALL
    SELECT 'inventory.film_id', count(*), count(TRY_CAST(film_id AS SMALLINT)) FROM inventory
    UNION ALL
    SELECT 'inventory.store_id', count(*), count(TRY_CAST(store_id AS SMALLINT)) FROM inventory
    UNION ALL
    SELECT 'rental.customer_id', count(*), count(TRY_CAST(customer_id AS SMALLINT)) FROM rental
    UNION ALL
    SELECT 'rental.staff_id', count(*), count(TRY_CAST(staff_id AS SMALLINT)) FROM rental
    UNION ALL
    SELECT 'payment.customer_id', count(*), count(TRY_CAST(customer_id AS SMALLINT)) FROM payment
    UNION ALL
    SELECT 'payment.staff_id', count(*), count(TRY_CAST(staff_id AS SMALLINT)) FROM payment
    UNION ALL
    SELECT 'staff.store_id', count(*), count(TRY_CAST(store_id AS SMALLINT)) FROM staff
    UNION ALL
    SELECT 'store.address_id', count(*), count(TRY_CAST(address_id AS SMALLINT)) FROM store
    UNION ALL
    SELECT 'address.city_id', count(*), count(TRY_CAST(city_id AS SMALLINT)) FROM address
    UNION ALL
    SELECT 'film.film_id', count(*), count(TRY_CAST(film_id AS INT)) FROM film
    UNION ALL
    SELECT 'inventory.inventory_id', count(*), count(TRY_CAST(inventory_id AS INT)) FROM inventory
    UNION ALL
    SELECT 'rental.rental_id', count(*), count(TRY_CAST(rental_id AS INT)) FROM rental
    UNION ALL
    SELECT 'payment.payment_id', count(*), count(TRY_CAST(payment_id AS INT)) FROM payment
    UNION ALL
    SELECT 'staff.staff_id', count(*), count(TRY_CAST(staff_id AS INT)) FROM staff
    UNION ALL
    SELECT 'store.store_id', count(*), count(TRY_CAST(store_id AS INT)) FROM store
    UNION ALL
    SELECT 'address.address_id', count(*), count(TRY_CAST(address_id AS INT)) FROM address
    UNION ALL
    SELECT 'city.city_id', count(*), count(TRY_CAST(city_id AS INT)) FROM city
    UNION ALL
    SELECT 'rental.inventory_id', count(*), count(TRY_CAST(inventory_id AS INT)) FROM rental
    UNION ALL
    SELECT 'payment.rental_id', count(*), count(TRY_CAST(rental_id AS INT)) FROM payment
)
