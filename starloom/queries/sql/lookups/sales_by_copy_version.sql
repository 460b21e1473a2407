SELECT inventory_id, inventory_version AS version_no, title, sum(amount)::DECIMAL(18, 2) AS amount
FROM (${history_payment_facts})
GROUP BY ALL
