-- uses: products_below_reorder_threshold
SELECT count(DISTINCT product_id) AS product_count FROM products_below_reorder_threshold
