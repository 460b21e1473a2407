SELECT * EXCLUDE (deleted) FROM (${versions_ended_by_last_load}) WHERE deleted IS NULL
