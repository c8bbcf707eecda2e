-- uses: curated_inventory
SELECT s.region, s.store_type, count(DISTINCT i.store_id) AS store_count, count(*) AS total_records,
       count(*) FILTER (WHERE i.stockout_flag) AS stockout_records,
       (count(*) FILTER (WHERE i.stockout_flag))::DOUBLE / count(*) AS stockout_rate
FROM curated_inventory i JOIN (SELECT DISTINCT store_id, region, store_type FROM stores) s ON i.store_id = s.store_id
GROUP BY s.region, s.store_type
