-- uses: conform_source_feed
WITH settings AS (
  SELECT product_id, reorder_level, reorder_quantity, supplier_id FROM (
    SELECT product_id, TRY_CAST(reorder_level AS DOUBLE) AS reorder_level,
           TRY_CAST(reorder_quantity AS DOUBLE) AS reorder_quantity, supplier_id,
           row_number() OVER (PARTITION BY product_id
                              ORDER BY TRY_CAST(reorder_level AS DOUBLE) NULLS LAST,
                                       TRY_CAST(reorder_quantity AS DOUBLE) NULLS LAST, supplier_id NULLS LAST) AS rk
    FROM products) p
  WHERE rk = 1),
lead AS (SELECT supplier_id, max(TRY_CAST(lead_time_days AS INTEGER)) AS lead FROM suppliers GROUP BY supplier_id),
cand AS (
  SELECT DISTINCT f.event_date, f.store_id, f.product_id
  FROM conform_source_feed f JOIN settings s ON f.product_id = s.product_id
  WHERE f.inventory_on_hand <= s.reorder_level),
ranked AS (
  SELECT *,
         row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws(chr(1), '42', CAST(event_date AS VARCHAR),
                                                                   store_id, product_id)), 1, 8))::BIGINT,
                                     event_date, store_id, product_id) AS pos,
         count(*) OVER () AS n
  FROM cand),
chosen AS (SELECT * FROM ranked WHERE pos <= round_even(0.35 * n, 0))
SELECT 'PO' || lpad(CAST(row_number() OVER (ORDER BY c.event_date, c.store_id, c.product_id) AS VARCHAR), 8, '0') AS po_id,
       c.product_id, s.supplier_id, c.store_id, CAST(s.reorder_quantity AS BIGINT) AS order_qty,
       c.event_date AS order_date, c.event_date + CAST(coalesce(l.lead, 5) AS INTEGER) AS expected_delivery_date,
       'Open' AS status
FROM chosen c JOIN settings s ON c.product_id = s.product_id LEFT JOIN lead l ON s.supplier_id = l.supplier_id
