SELECT ${date_title} AS date_title, date_dim_pk AS date_sort, sum(amount)::DECIMAL(18, 2) AS amount
FROM (${described_payments})
GROUP BY date_actual, date_dim_pk
