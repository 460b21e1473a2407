SELECT payment_date_fk AS date_sort, ${date_title} AS date_title,
       sum(amount)::DECIMAL(18, 2) AS amount, count(*) AS payment_count
FROM (SELECT *, payment_date::DATE AS date_actual FROM (${dated_payments}))
GROUP BY date_actual, payment_date_fk
