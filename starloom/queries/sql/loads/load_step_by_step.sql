-- A table shows its totals from before the last load until the phase that loads it.
WITH totals AS MATERIALIZED (FROM (${full_load_restart})),
     phases (phase, number) AS (
         VALUES ('staged', 1), ('cleared', 2), ('dimensions', 3), ('facts', 4), ('marts', 5)
     ),
     shown AS (
         SELECT phases.phase, table_name, row_count, amount,
                table_name LIKE 'core.fact%' AND number IN (2, 3) AS is_cleared
         FROM phases, totals
         WHERE (totals.phase = 'retried') = (number >= CASE
             WHEN table_name LIKE 'staging%' THEN 1 WHEN table_name LIKE 'core.dim%' THEN 3
             WHEN table_name LIKE 'core.fact%' THEN 4 ELSE 5 END)
     )
SELECT phase, table_name, if(is_cleared, 0, row_count) AS row_count,
       if(is_cleared, NULL, amount) AS amount
FROM shown
UNION ALL
SELECT phase, 'staging.inventory',
       (SELECT count(*) FROM (${copy_states})
        WHERE extracted AND load_no = (SELECT max(load_no) FROM (${copy_loads}))), NULL
FROM phases
UNION ALL
SELECT phase, 'staging.staff',
       (SELECT count(*) FROM (${employee_states})
        WHERE extracted AND load_no = (SELECT max(load_no) FROM (${employee_loads}))), NULL
FROM phases
