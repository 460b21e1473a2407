SELECT inventory_id, TIMESTAMP '2023-01-03' AS run_time,
       (DATE '2023-01-03' - last_update::DATE)::INT AS days_unchanged
FROM inventory
