WITH inventory AS (SELECT * EXCLUDE (snapshot_ts) FROM inventory_snapshot WHERE false)
SELECT inventory_id, version_no, film_id, title, effective_date_from, effective_date_to, is_active
FROM (${copy_versions})
