WITH needed AS (
    SELECT unnest(generate_series(min(time)::DATE, max(time)::DATE, INTERVAL 1 DAY))::DATE
               AS date_actual
    FROM (SELECT payment_date AS time FROM payment
          UNION ALL SELECT unnest([rental_date, return_date]) FROM rental
          UNION ALL ${calendar_days})
)
SELECT strftime(date_actual, '%Y%m%d')::INT AS date_dim_pk, date_actual,
       strftime(date_actual, '%G-W%V-%u') AS week_of_year_iso,
       isodow(date_actual) > 5 AS weekend_indr
FROM (FROM needed EXCEPT ${calendar_days})
