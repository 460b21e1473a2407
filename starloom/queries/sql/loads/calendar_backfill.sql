WITH sales_before AS (
    WITH inventory_snapshot AS (SELECT *, last_update AS snapshot_ts FROM inventory WHERE false),
         staff_snapshot AS (SELECT *, last_update AS snapshot_ts FROM staff WHERE false)
    FROM (${sales_by_date})
), keyed AS (
    -- For the second load, the source as the first load saw it plays the only snapshot.
    WITH inventory_snapshot AS (SELECT *, TIMESTAMP '2023-01-03' AS snapshot_ts FROM inventory),
         staff_snapshot AS (SELECT *, TIMESTAMP '2023-01-03' AS snapshot_ts FROM staff)
    SELECT happened::DATE AS day, return_date::DATE AS return_day, amount
    FROM (SELECT payment_date AS happened, inventory_id, payment.staff_id, amount
          FROM payment JOIN rental USING (rental_id)
          UNION ALL BY NAME
          SELECT rental_date AS happened, inventory_id, staff_id, return_date FROM rental)
    JOIN (${copy_versions}) AS copy USING (inventory_id)
    JOIN (${employee_versions}) AS employee USING (staff_id)
    WHERE happened BETWEEN copy.starts AND copy.ends
      AND happened BETWEEN employee.starts AND employee.ends
      AND year(happened) BETWEEN 2007 AND 2023
), days AS (
    SELECT range::DATE AS shown, strftime(range, '%Y%m%d')::INT AS date_dim_pk
    FROM range(DATE '2007-01-01', DATE '2024-01-01', INTERVAL 1 DAY)
)
SELECT date_dim_pk,
       (SELECT count(amount) FROM keyed WHERE day = shown) AS payment_facts,
       (SELECT count(*) FROM keyed WHERE day = shown AND amount IS NULL) AS rental_facts,
       (SELECT count(*) FROM keyed WHERE return_day = shown) AS return_facts,
       (SELECT amount FROM sales_before WHERE date_sort = date_dim_pk) AS amount_before,
       (SELECT sum(amount) FROM keyed WHERE day = shown)::DECIMAL(18, 2) AS amount_after
FROM days
