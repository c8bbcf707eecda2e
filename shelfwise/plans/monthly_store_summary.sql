-- uses: curated_inventory
SELECT store_id, year, month, count(DISTINCT event_date) AS days_reported, count(*) AS row_count,
       count(*) FILTER (WHERE stockout_flag) AS stockout_records, sum(units_sold) AS total_units_sold,
       sum(inventory_on_hand * price) AS inventory_value, avg(price) AS avg_price
FROM curated_inventory GROUP BY store_id, year, month
