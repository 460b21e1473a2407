count(*) AS payment_count, sum(amount)::DECIMAL(18, 2) AS amount
