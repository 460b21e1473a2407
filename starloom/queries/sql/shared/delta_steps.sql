-- Steps through each member's delta rows, carrying its version count and whether one is active.
WITH RECURSIVE delta AS (
    SELECT *, row_number() OVER (PARTITION BY dimension, natural_id ORDER BY load_no) AS step
    FROM (
        SELECT 'inventory' AS dimension, inventory_id AS natural_id, load_no, last_update, deleted,
               film_id IN (SELECT film_id FROM film) AS found
        FROM (${copy_states}) WHERE extracted
        UNION ALL
        SELECT 'staff', staff_id, load_no, last_update, deleted,
               store_id IN (SELECT store_id FROM (${workplaces}))
        FROM (${employee_states}) WHERE extracted
    )
), walk AS (
    SELECT *, 0 AS versions_before, false AS was_active, found AS adds FROM delta WHERE step = 1
    UNION ALL
    SELECT delta.*, walk.versions_before + walk.adds::INT, walk.adds,
           delta.found AND (delta.deleted IS NULL OR walk.versions_before + walk.adds::INT = 0)
    FROM walk
    JOIN delta ON (delta.dimension, delta.natural_id, delta.step)
                = (walk.dimension, walk.natural_id, walk.step + 1)
)
FROM walk
