-- All columns but the surrogate key, whose values are free.
SELECT inventory_id, version_no, film_id, title, rental_duration, rental_rate, length, rating,
       effective_date_from, effective_date_to, is_active
FROM (${copy_versions})
