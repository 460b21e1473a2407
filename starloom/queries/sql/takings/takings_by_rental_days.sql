SELECT rental_date::DATE AS day_out, return_date::DATE AS day_back,
       count(DISTINCT rental_id) AS rental_count, sum(amount)::DECIMAL(18, 2) AS amount
FROM rental LEFT JOIN payment USING (rental_id)
GROUP BY ALL
