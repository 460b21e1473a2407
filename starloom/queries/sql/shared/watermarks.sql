SELECT table_name, coalesce(max(update_dt), TIMESTAMP '1900-01-01') AS watermark,
       count(update_dt) AS log_rows
FROM (SELECT 'staging.' || unnest(
          ['film', 'inventory', 'rental', 'payment', 'staff', 'store', 'address', 'city']
      ) AS table_name)
LEFT JOIN load_log USING (table_name)
GROUP BY table_name
