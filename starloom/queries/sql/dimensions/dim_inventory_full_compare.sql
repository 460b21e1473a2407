WITH state_time AS (
    SELECT load_no, coalesce(snapshot_ts, TIMESTAMP '2023-01-03') AS taken FROM (${copy_loads})
), run AS (
    SELECT inventory_id, film_id, store_id, min(load_no) AS first_state, max(load_no) AS last_state
    FROM (SELECT *, load_no - row_number() OVER (
                        PARTITION BY inventory_id, film_id, store_id ORDER BY load_no) AS island
          FROM (${copy_states}) WHERE deleted IS NULL)
    GROUP BY inventory_id, film_id, store_id, island
)
SELECT inventory_id,
       (row_number() OVER (PARTITION BY inventory_id ORDER BY first_state))::INT AS version_no,
       film_id, store_id,
       (SELECT taken FROM state_time WHERE load_no = first_state) AS valid_from,
       (SELECT taken FROM state_time WHERE load_no = last_state + 1) AS valid_to
FROM run
