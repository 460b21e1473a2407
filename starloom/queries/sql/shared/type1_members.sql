-- The Type 1 rows left by the delta rows of a relation named applied.
WITH upsert AS (
    SELECT inventory_id, load_no, film.*
    FROM applied AS live JOIN film USING (film_id)
    WHERE NOT EXISTS (
        FROM applied AS removal
        WHERE removal.inventory_id = live.inventory_id
          AND removal.load_no >= live.load_no
          AND removal.deleted IS NOT NULL
    )
)
SELECT inventory_id, film_id, title, rental_duration, rental_rate, length, rating,
       min(load_no) OVER (PARTITION BY inventory_id) AS inserted_load
FROM upsert
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY load_no DESC) = 1
