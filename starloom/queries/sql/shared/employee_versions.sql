SELECT state.staff_id, first_name, last_name, address, district, city_name,
       version.* EXCLUDE (dimension, natural_id)
FROM (${versions}) AS version
JOIN (${employee_states}) AS state ON staff_id = natural_id AND state.load_no = version.load_no
JOIN (${workplaces}) AS workplace ON workplace.store_id = state.store_id
WHERE dimension = 'staff'
