-- The rentals begun within the calendar, with their payment totals.
SELECT rental_id, inventory_id, staff_id, rental_date,
       strftime(rental_date, '%Y%m%d')::INT AS rental_date_fk,
       if(return_date::DATE IN (${calendar_days}), strftime(return_date, '%Y%m%d')::INT, NULL)
           AS return_date_fk,
       (SELECT greatest(count(*), 1) FROM payment WHERE rental_id = rental.rental_id) AS cnt,
       (SELECT sum(amount) FROM payment WHERE rental_id = rental.rental_id)::DECIMAL(18, 2)
           AS amount
FROM rental
WHERE rental_date::DATE IN (${calendar_days})
