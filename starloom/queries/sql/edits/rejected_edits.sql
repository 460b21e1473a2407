SELECT DISTINCT *,
       CASE WHEN edit_kind NOT IN ('insert', 'update', 'delete', 'restore') THEN 'unknown_kind'
            WHEN edit_kind = 'insert'
                THEN if(film_id IS NULL OR store_id IS NULL, 'missing_value', NULL)
            WHEN inventory_id IS NULL THEN 'missing_key'
            WHEN edit_kind = 'update' AND film_id IS NULL AND store_id IS NULL THEN 'missing_value'
            WHEN inventory_id NOT IN (SELECT inventory_id FROM inventory) THEN 'unknown_key'
       END AS reason
FROM inventory_edit
WHERE reason IS NOT NULL
