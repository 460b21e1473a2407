SELECT payment_id, amount::DECIMAL(18, 2) AS amount,
       coalesce(strftime(date_actual, '%Y%m%d')::INT, -1) AS payment_date_fk,
       coalesce(title, 'Unknown') AS film_title,
       coalesce(employee.city_name, 'Unknown') AS city_name,
       date_actual IS NOT NULL AND title IS NOT NULL AND employee.city_name IS NOT NULL AS resolved
FROM payment
LEFT JOIN (${rentals_with_film}) AS rented ON rented.rental_id = payment.rental_id
LEFT JOIN (${dim_staff_rebuild}) AS employee ON employee.staff_id = payment.staff_id
LEFT JOIN (${calendar_days}) ON date_actual = payment_date::DATE
