-- A copy is out between two of its events wherever more rentals have begun than ended.
WITH spell AS (
    SELECT inventory_id, greatest(rental_date, TIMESTAMP '2022-01-01') AS starts,
           least(return_date, TIMESTAMP '2023-01-01') AS ends
    FROM rental WHERE starts < ends
), stretch AS (
    SELECT inventory_id, sum(step) OVER in_order AS open_rentals,
           epoch_us(lead(time) OVER in_order) - epoch_us(time) AS micros
    FROM (SELECT inventory_id, unnest([starts, ends]) AS time, unnest([1, -1]) AS step FROM spell)
    WINDOW in_order AS (PARTITION BY inventory_id ORDER BY time)
)
SELECT film_id, count(*) AS copy_count, count(*) - count(micros) AS idle_copies,
       coalesce(sum(micros), 0) / 1e6 / 86400 AS days_out,
       days_out / (365 * copy_count) AS utilization
FROM inventory
SEMI JOIN film USING (film_id)
LEFT JOIN (SELECT inventory_id, sum(micros) AS micros
           FROM stretch WHERE open_rentals > 0 GROUP BY ALL)
USING (inventory_id)
WHERE deleted IS NULL
GROUP BY film_id
