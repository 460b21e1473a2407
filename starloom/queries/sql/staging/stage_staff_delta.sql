SELECT staff.* FROM staff, (${watermarks})
WHERE table_name = 'staging.staff' AND greatest(last_update, deleted) >= watermark
