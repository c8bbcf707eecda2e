-- uses: curated_inventory
SELECT count(*) FILTER (WHERE stockout_flag) AS stockout_records FROM curated_inventory
