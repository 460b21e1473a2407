WITH edit AS (FROM inventory_edit)
FROM (${edited_inventory})
