SELECT rule_name, CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status, CAST(n AS BIGINT) AS failed_row_count FROM (
  SELECT 'product_id_complete' AS rule_name, count(*) FILTER (WHERE product_id IS NULL) AS n FROM products
  UNION ALL SELECT 'supplier_id_complete', count(*) FILTER (WHERE supplier_id IS NULL) FROM products
  UNION ALL SELECT 'reorder_level_non_negative', count(*) FILTER (WHERE TRY_CAST(reorder_level AS DOUBLE) < 0) FROM products
  UNION ALL SELECT 'reorder_quantity_positive', count(*) FILTER (WHERE TRY_CAST(reorder_quantity AS DOUBLE) <= 0) FROM products
) c
