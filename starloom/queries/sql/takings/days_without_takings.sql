SELECT unnest(range(min(payment_date)::DATE, max(payment_date)::DATE, INTERVAL 1 DAY))::DATE
           AS date_actual
FROM payment
EXCEPT
SELECT payment_date::DATE FROM payment
