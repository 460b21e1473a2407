WITH edit AS (FROM inventory_edit WHERE edit_kind = 'insert')
FROM (${edited_inventory})
