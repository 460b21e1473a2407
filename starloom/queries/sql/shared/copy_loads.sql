-- One load per snapshot of the copies, then one of the table itself, whose snapshot_ts is null.
SELECT snapshot_ts,
       (row_number() OVER in_order)::INT AS load_no,
       lag(snapshot_ts, 1, TIMESTAMP '1900-01-01') OVER in_order AS watermark
FROM (SELECT snapshot_ts FROM inventory_snapshot UNION SELECT NULL)
WINDOW in_order AS (ORDER BY snapshot_ts NULLS LAST)
