SELECT payment_id, count(DISTINCT inventory_version) AS copy_versions,
       count(DISTINCT staff_version) AS staff_versions, source_rows, count(*) AS fact_rows,
       (sum(amount) - source_amount)::DECIMAL(18, 2) AS excess_amount
FROM (${fact_payment_pit})
JOIN (SELECT payment_id, count(*) AS source_rows, sum(amount) AS source_amount
      FROM payment GROUP BY payment_id) USING (payment_id)
GROUP BY payment_id, source_rows, source_amount
HAVING count(*) > source_rows
