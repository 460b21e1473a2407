SELECT inventory_id,
       CASE WHEN kept.film_id IS NULL THEN 'missing' WHEN live.film_id IS NULL THEN 'extra'
            ELSE 'stale' END AS finding,
       live.film_id AS source_film_id, kept.film_id AS dimension_film_id
FROM (FROM inventory WHERE deleted IS NULL) AS live
FULL JOIN (${dim_inventory_scd1}) AS kept USING (inventory_id)
WHERE live.film_id IS DISTINCT FROM kept.film_id
