SELECT
  po_id, product_id, supplier_id, store_id,
  TRY_CAST(order_qty AS DOUBLE) AS order_qty,
  CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
  CASE WHEN regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(expected_delivery_date, '%Y-%m-%d') AS DATE) END AS expected_delivery_date,
  status,
  'run-20260101-0001' AS ingest_run_id,
  TIMESTAMPTZ '2026-01-01 06:00:00+00' AS processed_at
FROM purchase_orders
