-- uses: tagged_orders
SELECT * FROM tagged_orders
