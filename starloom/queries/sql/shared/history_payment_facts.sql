SELECT paid.*, copy.inventory_id, copy.version_no AS inventory_version, copy.title,
       employee.version_no AS staff_version, employee.city_name
FROM (${dated_payments}) AS paid, rental,
     (${copy_versions}) AS copy, (${employee_versions}) AS employee
WHERE rental.rental_id = paid.rental_id
  AND copy.inventory_id = rental.inventory_id
  AND employee.staff_id = paid.staff_id
  AND greatest(copy.starts, employee.starts) <= payment_date
  AND payment_date <= least(copy.ends, employee.ends)
