SELECT
  shipment_id, po_id, supplier_id, store_id, product_id,
  CASE WHEN regexp_full_match(shipped_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(shipped_date, '%Y-%m-%d') AS DATE) END AS shipped_date,
  CASE WHEN regexp_full_match(received_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(received_date, '%Y-%m-%d') AS DATE) END AS received_date,
  TRY_CAST(quantity_received AS DOUBLE) AS quantity_received,
  delivery_status,
  TRY_CAST(delay_days AS DOUBLE) AS delay_days,
  'run-20260101-0001' AS ingest_run_id,
  TIMESTAMPTZ '2026-01-01 06:00:00+00' AS processed_at
FROM shipments
