-- Joins each version to the one before it where the row that opened it would have been skipped.
WITH version AS (
    SELECT copy.*,
           (lag(step) OVER in_order = step - 1
            AND lag(deleted IS NULL) OVER in_order
            AND lag(film_id) OVER in_order = film_id) IS TRUE AS is_repeat
    FROM (${copy_versions}) AS copy
    JOIN (${delta_steps}) AS opening
      ON dimension = 'inventory' AND natural_id = inventory_id AND opening.load_no = copy.load_no
    WINDOW in_order AS (PARTITION BY inventory_id ORDER BY version_no)
), numbered AS (
    SELECT *, sum((NOT is_repeat)::INT) OVER (PARTITION BY inventory_id ORDER BY load_no) AS kept_no
    FROM version
)
SELECT inventory_id, kept_no::INT AS version_no, film_id, title,
       arg_min(effective_date_from, load_no) AS effective_date_from,
       arg_max(effective_date_to, load_no) AS effective_date_to,
       bool_or(is_active) AS is_active
FROM numbered
GROUP BY inventory_id, kept_no, film_id, title
