-- The payments within the calendar.
SELECT payment_id, rental_id, staff_id, amount::DECIMAL(18, 2) AS amount, payment_date, last_update,
       strftime(payment_date, '%Y%m%d')::INT AS payment_date_fk
FROM payment
WHERE payment_date >= TIMESTAMP '2007-01-01' AND payment_date < TIMESTAMP '2022-12-31'
