-- uses: tagged_orders
SELECT * FROM tagged_orders WHERE failure_reason = ''
