WITH staged AS (
    FROM (${whole_staging_totals})
    UNION ALL SELECT 'staging.inventory', count(*), NULL FROM inventory
    UNION ALL SELECT 'staging.staff', count(*), NULL FROM staff
)
SELECT 'staged' AS phase, * FROM staged
UNION ALL
SELECT 'reset', table_name, 0, NULL FROM staged
