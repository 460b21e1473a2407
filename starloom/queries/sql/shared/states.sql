SELECT 'inventory' AS dimension, load_no, inventory_id AS natural_id, extracted,
       [film_id::TEXT, store_id::TEXT, last_update::TEXT, deleted::TEXT] AS content
FROM (${copy_states})
UNION ALL
SELECT 'staff', load_no, staff_id, extracted,
       [first_name, last_name, store_id::TEXT, last_update::TEXT, deleted::TEXT]
FROM (${employee_states})
