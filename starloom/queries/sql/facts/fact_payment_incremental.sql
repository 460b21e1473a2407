WITH version AS (${versions_before_last_load}),
earlier AS (
    SELECT payment_id, copy.version_no AS inventory_version,
           employee.version_no AS staff_version, amount
    FROM (${dated_payments}) AS paid, rental, version AS copy, version AS employee
    WHERE rental.rental_id = paid.rental_id
      AND copy.dimension = 'inventory' AND copy.natural_id = rental.inventory_id
      AND employee.dimension = 'staff' AND employee.natural_id = paid.staff_id
      AND greatest(copy.starts, employee.starts) <= payment_date
      AND payment_date <= least(copy.ends, employee.ends)
), later AS (
    SELECT payment_id, inventory_version, staff_version, amount FROM (${fact_payment_pit})
)
SELECT payment_id, inventory_version, staff_version, change_kind,
       count(*) AS fact_rows, sum(amount)::DECIMAL(18, 2) AS amount
FROM (SELECT *, 'removed' AS change_kind FROM (FROM earlier EXCEPT ALL FROM later)
      UNION ALL
      SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM earlier))
GROUP BY ALL
