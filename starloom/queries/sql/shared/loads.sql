SELECT 'inventory' AS dimension, load_no FROM (${copy_loads})
UNION ALL
SELECT 'staff', load_no FROM (${employee_loads})
