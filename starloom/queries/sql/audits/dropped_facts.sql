WITH event AS (
    SELECT 'payment' AS fact, payment_id AS source_id, inventory_id, payment.staff_id,
           payment_date AS time
    FROM payment LEFT JOIN rental USING (rental_id)
    WHERE payment_id NOT IN (SELECT payment_id FROM (${fact_payment_pit}))
    UNION ALL
    SELECT 'rental', rental_id, inventory_id, staff_id, rental_date
    FROM rental
    WHERE rental_id NOT IN (SELECT rental_id FROM (${fact_rental_pit}))
), explained AS (
    SELECT fact, source_id,
           CASE WHEN inventory_id IS NULL THEN 'no_rental'
                WHEN NOT EXISTS (FROM (${copy_versions}) AS copy
                                 WHERE copy.inventory_id = event.inventory_id
                                   AND time BETWEEN starts AND ends) THEN 'no_copy_version'
                WHEN NOT EXISTS (FROM (${employee_versions}) AS employee
                                 WHERE employee.staff_id = event.staff_id
                                   AND time BETWEEN starts AND ends) THEN 'no_staff_version'
                ELSE 'outside_calendar'
           END AS reason
    FROM event
)
SELECT *, count(*) AS source_rows FROM explained GROUP BY ALL
