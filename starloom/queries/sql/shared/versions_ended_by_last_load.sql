SELECT inventory_id, version_no, film_id, title, effective_date_from, effective_date_to, is_active,
       deleted
FROM (${copy_versions})
JOIN (${delta_steps}) AS ending
  ON dimension = 'inventory' AND natural_id = inventory_id AND versions_before = version_no
WHERE was_active AND ending.load_no = (${last_copy_load})
