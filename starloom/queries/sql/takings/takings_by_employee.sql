SELECT staff_id, sum(amount)::DECIMAL(18, 2) AS amount FROM payment GROUP BY staff_id
