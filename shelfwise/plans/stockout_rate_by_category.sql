-- uses: curated_inventory
SELECT category, count(*) AS total_records, count(*) FILTER (WHERE stockout_flag) AS stockout_records,
       (count(*) FILTER (WHERE stockout_flag))::DOUBLE / count(*) AS stockout_rate
FROM curated_inventory GROUP BY category
