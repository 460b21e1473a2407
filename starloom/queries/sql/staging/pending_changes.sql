SELECT table_name, watermark, pending_rows
FROM (${watermarks})
JOIN (SELECT 'staging.inventory' AS table_name, count(*) AS pending_rows
      FROM (${stage_inventory_delta})
      UNION ALL SELECT 'staging.staff', count(*) FROM (${stage_staff_delta})) USING (table_name)
