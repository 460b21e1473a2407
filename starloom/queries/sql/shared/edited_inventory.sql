-- The copies after the edits of a relation named edit, applied one at a time in order.
WITH RECURSIVE ordered AS (
    SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY edited_at, edit_id) AS step
    FROM (SELECT DISTINCT * FROM edit)
    WHERE edit_kind IN ('delete', 'restore')
       OR edit_kind = 'update' AND coalesce(film_id, store_id) IS NOT NULL
), copy AS (
    SELECT *, 0::BIGINT AS step FROM inventory
    UNION ALL
    SELECT copy.inventory_id,
           if(edit_kind = 'update', coalesce(ordered.film_id, copy.film_id), copy.film_id),
           if(edit_kind = 'update', coalesce(ordered.store_id, copy.store_id), copy.store_id),
           if(edit_kind = 'delete', last_update, edited_at),
           CASE edit_kind WHEN 'update' THEN deleted WHEN 'delete' THEN edited_at END,
           ordered.step
    FROM copy
    JOIN ordered ON ordered.inventory_id = copy.inventory_id AND ordered.step = copy.step + 1
)
SELECT * EXCLUDE (step) FROM copy QUALIFY step = max(step) OVER (PARTITION BY inventory_id)
UNION ALL
SELECT (SELECT coalesce(max(inventory_id), 0) FROM inventory)
           + row_number() OVER (ORDER BY edited_at, edit_id),
       film_id, store_id, edited_at, NULL
FROM (SELECT DISTINCT * FROM edit)
WHERE edit_kind = 'insert' AND film_id IS NOT NULL AND store_id IS NOT NULL
