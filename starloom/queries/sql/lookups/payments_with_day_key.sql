SELECT payment_id, amount::DECIMAL(5, 2) AS amount, payment_date, payment_date_fk
FROM (${dated_payments})
