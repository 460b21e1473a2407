-- For the second load, the source as the first load saw it plays the only snapshot.
WITH second_load AS (
    WITH inventory_snapshot AS (SELECT *, TIMESTAMP '2023-01-03' AS snapshot_ts FROM inventory),
         staff_snapshot AS (SELECT *, TIMESTAMP '2023-01-03' AS snapshot_ts FROM staff)
    FROM (${result_totals})
), run (load_no, watermark) AS (VALUES (1, TIMESTAMP '1900-01-01'), (2, TIMESTAMP '2023-01-03'))
SELECT 1 AS load_no, * FROM (${first_load_totals})
UNION ALL
SELECT 2, * FROM second_load
UNION ALL
SELECT load_no, 'staging.last_update', 2 * load_no, NULL FROM run
UNION ALL
SELECT load_no, 'staging.inventory', count(inventory_id), NULL
FROM run LEFT JOIN inventory ON greatest(last_update, deleted) >= watermark GROUP BY load_no
UNION ALL
SELECT load_no, 'staging.staff', count(staff_id), NULL
FROM run LEFT JOIN staff ON greatest(last_update, deleted) >= watermark GROUP BY load_no
