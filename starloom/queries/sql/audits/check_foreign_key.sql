WITH dated AS (
    SELECT 'payment.payment_date' AS link, payment_date::DATE AS date_actual FROM payment
    UNION ALL SELECT 'rental.rental_date', rental_date::DATE FROM rental
    UNION ALL SELECT 'rental.return_date', return_date::DATE
              FROM rental WHERE return_date IS NOT NULL
), broken AS (
    SELECT link, strftime(date_actual, '%Y%m%d')::BIGINT AS missing_key
    FROM dated ANTI JOIN (${calendar_days}) USING (date_actual)
    UNION ALL SELECT 'payment.rental_id', rental_id FROM payment ANTI JOIN rental USING (rental_id)
    UNION ALL SELECT 'payment.staff_id', staff_id FROM payment ANTI JOIN staff USING (staff_id)
    UNION ALL SELECT 'rental.inventory_id', inventory_id
              FROM rental ANTI JOIN inventory USING (inventory_id)
    UNION ALL SELECT 'rental.staff_id', staff_id FROM rental ANTI JOIN staff USING (staff_id)
    UNION ALL SELECT 'inventory.film_id', film_id FROM inventory ANTI JOIN film USING (film_id)
    UNION ALL SELECT 'inventory.store_id', store_id FROM inventory ANTI JOIN store USING (store_id)
    UNION ALL SELECT 'staff.store_id', store_id FROM staff ANTI JOIN store USING (store_id)
    UNION ALL SELECT 'store.address_id', address_id FROM store ANTI JOIN address USING (address_id)
    UNION ALL SELECT 'address.city_id', city_id FROM address ANTI JOIN city USING (city_id)
)
SELECT link, missing_key, count(*) AS row_count FROM broken GROUP BY link, missing_key
