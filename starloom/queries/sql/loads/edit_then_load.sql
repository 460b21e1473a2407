-- The unedited copies play the only snapshot, and the edited ones the current state.
WITH original AS (FROM inventory),
edit AS (FROM inventory_edit),
edited AS (${edited_inventory}),
first_load AS (
    WITH inventory_snapshot AS (SELECT *, last_update AS snapshot_ts FROM original WHERE false)
    SELECT title AS film_title, sum(amount)::DECIMAL(18, 2) AS amount_before
    FROM (${upsert_payment_facts}) GROUP BY title
), second_load AS (
    WITH inventory_snapshot AS (SELECT *, TIMESTAMP '2023-01-03' AS snapshot_ts FROM original),
         inventory AS (FROM edited)
    SELECT title AS film_title, sum(amount)::DECIMAL(18, 2) AS amount_after
    FROM (${upsert_payment_facts}) GROUP BY title
)
FROM first_load FULL JOIN second_load USING (film_title)
