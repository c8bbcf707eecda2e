-- uses: curated_orders
SELECT * FROM curated_orders
