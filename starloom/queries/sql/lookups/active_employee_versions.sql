SELECT staff_id, version_no, last_name, city_name, effective_date_from, effective_date_to, is_active
FROM (${employee_versions})
WHERE is_active
