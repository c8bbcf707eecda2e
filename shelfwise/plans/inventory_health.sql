-- uses: curated_inventory
SELECT event_date, store_id, product_id, category, region, inventory_on_hand, units_sold, available_stock,
       stockout_flag, price, inventory_on_hand * price AS estimated_inventory_value
FROM curated_inventory
