WITH spell AS (
    SELECT inventory_id, rental_date::DATE AS rented, return_date::DATE AS returned,
           coalesce(return_date::DATE, DATE '9999-12-31') AS back
    FROM rental
)
SELECT date_actual,
       (SELECT count(*) FROM spell WHERE rented = date_actual) AS rented_count,
       (SELECT count(*) FROM spell WHERE returned = date_actual) AS returned_count,
       count(inventory_id) AS rentals_out, count(DISTINCT inventory_id) AS copies_out
FROM (${calendar_days}) LEFT JOIN spell ON rented <= date_actual AND date_actual < back
GROUP BY date_actual
