-- uses: curated_inventory
WITH g AS (SELECT store_id, product_id, max(event_date) AS latest_event_date, avg(units_sold) AS m
           FROM curated_inventory GROUP BY store_id, product_id)
SELECT g.store_id, g.product_id, g.latest_event_date, i.inventory_on_hand, i.available_stock, i.stockout_flag,
       g.m AS avg_units_sold_per_day, i.inventory_on_hand / nullif(g.m, 0) AS days_of_cover
FROM g JOIN curated_inventory i
  ON i.store_id = g.store_id AND i.product_id = g.product_id AND i.event_date = g.latest_event_date
