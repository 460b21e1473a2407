SELECT max(load_no) FROM (${copy_loads})
