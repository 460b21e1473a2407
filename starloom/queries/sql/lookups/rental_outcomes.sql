SELECT rental_id,
       CASE return_date > due WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'open' END
           AS outcome
FROM (${rentals_with_film})
