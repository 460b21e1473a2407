SELECT inventory_id, version_no, film_id, title, effective_date_from, effective_date_to, is_active
FROM (${copy_versions})
WHERE load_no = (${last_copy_load}) AND version_no = 1
