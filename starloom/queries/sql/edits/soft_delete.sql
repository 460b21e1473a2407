WITH edit AS (FROM inventory_edit WHERE edit_kind = 'delete')
FROM (${edited_inventory})
