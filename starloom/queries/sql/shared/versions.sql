SELECT opening.dimension, opening.natural_id, opening.load_no,
       opening.versions_before + 1 AS version_no,
       if(opening.versions_before = 0, TIMESTAMP '1900-01-01', opening.last_update) AS starts,
       coalesce(ending.deleted, ending.last_update, opening.deleted, TIMESTAMP '9999-01-01')
           AS ends,
       strftime(starts, '%Y-%m-%d %H:%M:%S.%f') AS effective_date_from,
       strftime(ends, '%Y-%m-%d %H:%M:%S.%f') AS effective_date_to,
       ending.step IS NULL AS is_active
FROM (${delta_steps}) AS opening
LEFT JOIN (${delta_steps}) AS ending
       ON ending.dimension = opening.dimension
      AND ending.natural_id = opening.natural_id
      AND ending.step = opening.step + 1
WHERE opening.adds
