WITH applied AS (FROM (${copy_deltas}) WHERE load_no < (${last_copy_load}) OR deleted IS NOT NULL)
SELECT inventory_id, film_id, title, inserted_load FROM (${type1_members})
