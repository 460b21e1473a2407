WITH seen AS (
    SELECT rental_id, rental_date, return_date, count(amount) AS payment_count,
           sum(amount)::DECIMAL(18, 2) AS amount,
           greatest(rental_date, return_date, max(last_update)) AS last_news
    FROM rental LEFT JOIN payment USING (rental_id)
    GROUP BY rental_id, rental_date, return_date
)
SELECT rental_id, return_date, payment_count, amount,
       1 + (rental_date >= '2022-01-01')::INT + (rental_date >= '2022-08-01')::INT AS inserted_load,
       1 + (last_news >= '2022-01-01')::INT + (last_news >= '2022-08-01')::INT AS updated_load
FROM seen
