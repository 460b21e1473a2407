SELECT state.* EXCLUDE (snapshot_ts), load_no,
       greatest(last_update, deleted) >= watermark AS extracted
FROM (FROM inventory_snapshot UNION ALL BY NAME FROM inventory) AS state
JOIN (${copy_loads}) AS run ON state.snapshot_ts IS NOT DISTINCT FROM run.snapshot_ts
