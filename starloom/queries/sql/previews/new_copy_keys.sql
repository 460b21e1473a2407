SELECT inventory_id FROM (${copy_deltas}) WHERE load_no = (${last_copy_load})
EXCEPT
SELECT inventory_id FROM (${copy_versions}) WHERE load_no < (${last_copy_load})
