-- uses: curated_inventory
SELECT (count(*) FILTER (WHERE stockout_flag))::DOUBLE / nullif(count(*), 0) AS stockout_rate
FROM curated_inventory
