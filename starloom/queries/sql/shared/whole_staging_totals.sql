SELECT 'staging.payment' AS table_name, count(*) AS row_count, sum(amount)::DECIMAL(18, 2) AS amount
FROM payment
UNION ALL SELECT 'staging.film', count(*), NULL FROM film
UNION ALL SELECT 'staging.rental', count(*), NULL FROM rental
UNION ALL SELECT 'staging.store', count(*), NULL FROM store
UNION ALL SELECT 'staging.address', count(*), NULL FROM address
UNION ALL SELECT 'staging.city', count(*), NULL FROM city
