-- uses: curated_inventory
SELECT product_id, category, avg(units_sold) AS avg_units_sold_per_day, sum(units_sold) AS total_units_sold,
       count(DISTINCT event_date) AS active_days
FROM curated_inventory GROUP BY product_id, category
