-- All columns but the surrogate key, whose values are free.
WITH applied AS (FROM (${copy_deltas}) WHERE load_no < (${last_copy_load}) OR deleted IS NULL)
SELECT inventory_id, film_id, title, inserted_load FROM (${type1_members})
