SELECT DISTINCT product_id, TRY_CAST(reorder_level AS DOUBLE) AS reorder_level,
       TRY_CAST(reorder_quantity AS DOUBLE) AS reorder_quantity
FROM products
