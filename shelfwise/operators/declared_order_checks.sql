-- uses: typed_orders
SELECT rule_name, CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status, CAST(n AS BIGINT) AS failed_row_count FROM (
  SELECT 'po_id_complete' AS rule_name, count(*) FILTER (WHERE po_id IS NULL) AS n FROM typed_orders
  UNION ALL SELECT 'supplier_id_complete', count(*) FILTER (WHERE supplier_id IS NULL) FROM typed_orders
  UNION ALL SELECT 'order_date_complete', count(*) FILTER (WHERE order_date IS NULL) FROM typed_orders
  UNION ALL SELECT 'order_qty_positive', count(*) FILTER (WHERE order_qty <= 0) FROM typed_orders
) c
