WITH counted AS (
    SELECT 'inventory' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM inventory
    UNION ALL BY NAME
    SELECT 'staff' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM staff
    UNION ALL BY NAME
    SELECT 'rental' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM rental
    UNION ALL BY NAME
    SELECT 'payment' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM payment
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
       value[3] AS distinct_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name)))
