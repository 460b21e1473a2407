-- Without snapshots, every other statement describes a single load of the current source.
WITH inventory_snapshot AS (SELECT *, last_update AS snapshot_ts FROM inventory WHERE false),
     staff_snapshot AS (SELECT *, last_update AS snapshot_ts FROM staff WHERE false)
FROM (${result_totals})
