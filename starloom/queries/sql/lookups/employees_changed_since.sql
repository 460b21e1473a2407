SELECT * FROM staff WHERE last_update >= TIMESTAMP '2022-08-06'
