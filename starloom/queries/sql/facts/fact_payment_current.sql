-- All columns but the surrogate key, whose values are free.
SELECT payment_id, amount, payment_date_fk, inventory_id, film_id, staff_id
FROM (${upsert_payment_facts})
