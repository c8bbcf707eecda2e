-- uses: curated_inventory, reorder_settings
SELECT i.event_date, i.store_id, i.product_id, i.category, i.inventory_on_hand, r.reorder_level,
       r.reorder_quantity, r.reorder_level - i.inventory_on_hand AS units_below_threshold
FROM curated_inventory i JOIN reorder_settings r ON i.product_id = r.product_id
WHERE i.inventory_on_hand <= r.reorder_level
