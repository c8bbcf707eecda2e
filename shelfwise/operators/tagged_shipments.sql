-- uses: typed_orders, tagged_orders, typed_shipments
SELECT
  s.shipment_id, s.po_id, s.supplier_id, s.store_id, s.product_id, s.shipped_date, s.received_date,
  s.quantity_received, s.delivery_status, s.delay_days, s.ingest_run_id, s.processed_at,
  concat_ws('; ',
    CASE WHEN s.shipment_id IS NULL OR trim(s.shipment_id) = '' THEN 'shipment_id_not_null' END,
    CASE WHEN s.po_id IS NULL OR NOT EXISTS (
           SELECT 1 FROM tagged_orders o WHERE o.failure_reason = '' AND o.po_id = s.po_id)
         THEN 'po_id_exists_in_purchase_orders' END,
    CASE WHEN s.supplier_id IS NULL OR NOT EXISTS (SELECT 1 FROM suppliers u WHERE u.supplier_id = s.supplier_id)
         THEN 'supplier_id_exists_in_suppliers' END,
    CASE WHEN s.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
         THEN 'product_id_exists_in_products' END,
    CASE WHEN s.store_id IS NULL OR NOT EXISTS (SELECT 1 FROM stores t WHERE t.store_id = s.store_id)
         THEN 'store_id_exists_in_stores' END,
    CASE WHEN s.received_date < s.shipped_date THEN 'received_date_not_before_shipped_date' END,
    CASE WHEN s.quantity_received < 0 THEN 'quantity_received_non_negative' END
  ) AS failure_reason,
  CAST(year(s.received_date) AS INTEGER) AS received_year,
  CAST(month(s.received_date) AS INTEGER) AS received_month
FROM typed_shipments s
