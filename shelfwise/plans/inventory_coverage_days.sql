-- uses: curated_inventory
SELECT store_id, product_id, max(inventory_on_hand) AS inventory_on_hand,
       avg(units_sold) AS avg_units_sold_per_day,
       max(inventory_on_hand) / nullif(avg(units_sold), 0) AS coverage_days
FROM curated_inventory GROUP BY store_id, product_id
