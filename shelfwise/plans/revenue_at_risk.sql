-- uses: curated_inventory
SELECT store_id, product_id, category, count(*) FILTER (WHERE stockout_flag) AS stockout_days,
       avg(units_sold) AS avg_units_sold_per_day, avg(price) AS avg_price,
       count(*) FILTER (WHERE stockout_flag) * avg(units_sold) * avg(price) AS estimated_revenue_at_risk
FROM curated_inventory GROUP BY store_id, product_id, category
