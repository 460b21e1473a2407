SELECT ${date_title} AS date_title, sum(amount)::DECIMAL(18, 2) AS amount,
       payment_date_fk AS date_sort
FROM (SELECT *, payment_date::DATE AS date_actual FROM (${history_payment_facts}))
GROUP BY date_actual, payment_date_fk
