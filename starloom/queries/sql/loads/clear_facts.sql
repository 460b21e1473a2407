WITH loaded AS (SELECT *, table_name LIKE 'core.fact%' AS is_fact FROM (${first_load_totals}))
SELECT 'loaded' AS phase, table_name, row_count, amount FROM loaded
UNION ALL
SELECT 'cleared', table_name, if(is_fact, 0, row_count), if(is_fact, NULL, amount) FROM loaded
