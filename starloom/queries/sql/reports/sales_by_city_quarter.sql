SELECT city_name,
       year(payment_date)::INT AS year_actual, quarter(payment_date)::INT AS quarter_actual,
       count(*) AS fact_count, sum(amount)::DECIMAL(18, 2) AS amount,
       count(DISTINCT staff_id) AS staff_count
FROM (${history_payment_facts})
GROUP BY ALL
