SELECT version.dimension, version.natural_id, version_no, starts,
       if(ending.load_no = last_load, coalesce(opening.deleted, TIMESTAMP '9999-01-01'), ends)
           AS ends
FROM (${versions}) AS version
JOIN (SELECT 'inventory' AS dimension, max(load_no) AS last_load FROM (${copy_loads})
      UNION ALL SELECT 'staff', max(load_no) FROM (${employee_loads})) USING (dimension)
JOIN (${delta_steps}) AS opening USING (dimension, natural_id, load_no)
LEFT JOIN (${delta_steps}) AS ending
       ON ending.dimension = version.dimension
      AND ending.natural_id = version.natural_id
      AND ending.step = opening.step + 1
WHERE version.load_no < last_load
