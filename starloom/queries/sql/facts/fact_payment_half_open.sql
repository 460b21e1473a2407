SELECT payment_id, amount, payment_date_fk, inventory_id, inventory_version, staff_id, staff_version
FROM (${history_payment_facts})
WHERE (inventory_id, inventory_version, payment_date)
          NOT IN (SELECT (inventory_id, version_no, ends) FROM (${copy_versions}))
  AND (staff_id, staff_version, payment_date)
          NOT IN (SELECT (staff_id, version_no, ends) FROM (${employee_versions}))
