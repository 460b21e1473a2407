-- A last load with empty sources changes nothing, so it shows what the snapshots alone leave.
WITH stopped AS (
    WITH inventory AS (SELECT * EXCLUDE (snapshot_ts) FROM inventory_snapshot WHERE false),
         staff AS (SELECT * EXCLUDE (snapshot_ts) FROM staff_snapshot WHERE false)
    FROM (${result_totals})
)
SELECT 'stopped' AS phase, * FROM stopped
UNION ALL
SELECT 'stopped', 'staging.last_update', count(*) - 2, NULL FROM (${loads})
UNION ALL
SELECT 'retried', * FROM (${result_totals})
UNION ALL
SELECT 'retried', 'staging.last_update', count(*), NULL FROM (${loads})
