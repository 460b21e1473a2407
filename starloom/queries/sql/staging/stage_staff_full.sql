SELECT * EXCLUDE (deleted, last_update) FROM staff
