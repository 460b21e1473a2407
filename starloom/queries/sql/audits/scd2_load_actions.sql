SELECT dimension, load_no,
       (SELECT count(*) FROM (${states}) AS state
        WHERE state.dimension = run.dimension AND state.load_no = run.load_no) AS source_rows,
       count(step) AS delta_rows,
       count(*) FILTER (versions_before = 0) AS new_keys,
       count(*) FILTER (adds AND versions_before = 0) AS first_versions,
       count(*) FILTER (adds AND versions_before > 0) AS next_versions,
       count(*) FILTER (was_active AND deleted IS NOT NULL) AS closed_deleted,
       count(*) FILTER (was_active AND deleted IS NULL) AS closed_changed,
       count(*) FILTER (NOT found AND (versions_before = 0 OR deleted IS NULL)) AS lookup_misses
FROM (${loads}) AS run LEFT JOIN (${delta_steps}) USING (dimension, load_no)
GROUP BY dimension, load_no
