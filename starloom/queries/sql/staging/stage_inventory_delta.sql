SELECT inventory.* FROM inventory, (${watermarks})
WHERE table_name = 'staging.inventory' AND greatest(last_update, deleted) >= watermark
