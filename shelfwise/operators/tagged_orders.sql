-- uses: typed_orders
SELECT
  o.po_id, o.product_id, o.supplier_id, o.store_id, o.order_qty, o.order_date, o.expected_delivery_date,
  o.status, o.ingest_run_id, o.processed_at,
  concat_ws('; ',
    CASE WHEN o.po_id IS NULL OR trim(o.po_id) = '' THEN 'po_id_not_null' END,
    CASE WHEN o.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
         THEN 'product_id_exists_in_products' END,
    CASE WHEN o.store_id IS NULL OR NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = o.store_id)
         THEN 'store_id_exists_in_stores' END,
    CASE WHEN o.supplier_id IS NULL OR NOT EXISTS (SELECT 1 FROM suppliers u WHERE u.supplier_id = o.supplier_id)
         THEN 'supplier_id_exists_in_suppliers' END,
    CASE WHEN o.expected_delivery_date < o.order_date THEN 'expected_delivery_not_before_order_date' END,
    CASE WHEN o.order_qty <= 0 THEN 'order_qty_positive' END
  ) AS failure_reason,
  CAST(year(o.order_date) AS INTEGER) AS order_year,
  CAST(month(o.order_date) AS INTEGER) AS order_month
FROM typed_orders o
