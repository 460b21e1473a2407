SELECT replace(table_name, 'staging.', '') AS table_name, row_count
FROM (${reset_staging})
WHERE phase = 'staged'
