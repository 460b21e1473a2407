SELECT * EXCLUDE (deleted) FROM inventory WHERE deleted IS NULL
