-- uses: curated_inventory
WITH s AS (
  SELECT store_id, product_id, event_date, units_sold,
         event_date - CAST(row_number() OVER (PARTITION BY store_id, product_id ORDER BY event_date) AS INTEGER) AS island
  FROM curated_inventory WHERE stockout_flag)
SELECT store_id, product_id, min(event_date) AS start_date, max(event_date) AS end_date,
       CAST(max(event_date) - min(event_date) + 1 AS INTEGER) AS stockout_days,
       coalesce(sum(units_sold), 0.0) AS lost_units_estimate
FROM s GROUP BY store_id, product_id, island
