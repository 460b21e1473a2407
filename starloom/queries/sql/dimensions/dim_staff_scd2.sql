-- All columns but the surrogate key, whose values are free.
SELECT staff_id, version_no, first_name, last_name, address, district, city_name,
       effective_date_from, effective_date_to, is_active
FROM (${employee_versions})
