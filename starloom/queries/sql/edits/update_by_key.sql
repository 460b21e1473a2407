WITH edit AS (FROM inventory_edit WHERE edit_kind = 'update')
FROM (${edited_inventory})
