SELECT * EXCLUDE (last_update) REPLACE (amount::DECIMAL(18, 2) AS amount) FROM payment
