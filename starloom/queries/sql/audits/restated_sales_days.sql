-- A last load with empty sources changes nothing, so it shows what the snapshots alone leave.
WITH earlier AS (
    WITH inventory AS (SELECT * EXCLUDE (snapshot_ts) FROM inventory_snapshot WHERE false),
         staff AS (SELECT * EXCLUDE (snapshot_ts) FROM staff_snapshot WHERE false)
    FROM (${sales_by_date})
)
SELECT date_sort, earlier.amount AS amount_before, later.amount AS amount_after,
       (coalesce(later.amount, 0) - coalesce(earlier.amount, 0))::DECIMAL(18, 2) AS difference
FROM earlier FULL JOIN (${sales_by_date}) AS later USING (date_sort)
WHERE difference <> 0
