SELECT * FROM rental WHERE dayname(rental_date) IN ('Saturday', 'Sunday')
