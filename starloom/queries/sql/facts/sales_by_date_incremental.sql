SELECT payment_date_fk AS date_sort, sum(amount)::DECIMAL(18, 2) AS amount,
       count(*) AS payment_count, min(batch) AS first_batch, max(batch) AS last_batch
FROM (SELECT *, 1 + (last_update >= '2022-01-01')::INT + (last_update >= '2022-08-01')::INT AS batch
      FROM (${dated_payments}))
GROUP BY payment_date_fk
