-- uses: products_below_reorder_threshold
SELECT CAST(row_number() OVER (ORDER BY units_below_threshold DESC, event_date DESC, store_id, product_id,
                                        reorder_level, reorder_quantity) AS INTEGER) AS rank,
       event_date, store_id, product_id, category, inventory_on_hand, reorder_level, reorder_quantity,
       units_below_threshold
FROM products_below_reorder_threshold
ORDER BY rank
LIMIT 20
