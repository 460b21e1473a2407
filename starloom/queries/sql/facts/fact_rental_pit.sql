-- All columns but the surrogate key, whose values are free.
SELECT rental_id, copy.inventory_id, copy.version_no AS inventory_version,
       employee.staff_id, employee.version_no AS staff_version,
       rental_date_fk, return_date_fk, cnt, amount
FROM (${dated_rentals}) AS rented, (${copy_versions}) AS copy, (${employee_versions}) AS employee
WHERE copy.inventory_id = rented.inventory_id
  AND employee.staff_id = rented.staff_id
  AND greatest(copy.starts, employee.starts) <= rental_date
  AND rental_date <= least(copy.ends, employee.ends)
