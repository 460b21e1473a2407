SELECT store_id, count(*) AS rental_count, count(return_date) AS returned_count,
       count(*) FILTER (return_date > due) AS late_count,
       count(*) FILTER (overdue) AS overdue_count,
       sum(if(overdue, replacement_cost, 0))::DECIMAL(18, 2) AS overdue_value,
       late_count / nullif(returned_count, 0) AS late_share
FROM (SELECT *, return_date IS NULL AND due < TIMESTAMP '2023-01-03' AS overdue
      FROM (${rentals_with_film}))
GROUP BY store_id
