WITH edit AS (FROM inventory_edit WHERE edit_kind = 'restore')
FROM (${edited_inventory})
