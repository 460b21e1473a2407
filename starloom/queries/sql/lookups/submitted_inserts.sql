SELECT edit_id, edited_at, film_id, store_id FROM inventory_edit WHERE edit_kind = 'insert'
