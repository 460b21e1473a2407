FROM (${first_load_totals})
UNION ALL FROM (${whole_staging_totals})
UNION ALL SELECT 'core.dim_date', count(*), NULL FROM (${calendar_days})
UNION ALL SELECT 'staging.inventory', count(*), NULL FROM inventory
          WHERE greatest(last_update, deleted) >= TIMESTAMP '1900-01-01'
UNION ALL SELECT 'staging.staff', count(*), NULL FROM staff
          WHERE greatest(last_update, deleted) >= TIMESTAMP '1900-01-01'
