SELECT * EXCLUDE (extracted) FROM (${copy_states}) WHERE extracted
