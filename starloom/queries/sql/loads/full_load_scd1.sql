WITH fact AS (SELECT *, payment_date::DATE AS date_actual FROM (${upsert_payment_facts}))
SELECT 'sales_date' AS mart, ${date_title} AS title, payment_date_fk AS date_sort,
       sum(amount)::DECIMAL(18, 2) AS amount
FROM fact GROUP BY date_actual, payment_date_fk
UNION ALL
SELECT 'sales_film', title, NULL, sum(amount)::DECIMAL(18, 2) FROM fact GROUP BY title
