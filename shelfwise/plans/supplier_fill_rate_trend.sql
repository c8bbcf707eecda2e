-- uses: purchase_order_fill, curated_orders, curated_shipments
WITH placed AS (SELECT DISTINCT po_id, supplier_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM curated_orders),
o AS (SELECT p.supplier_id, p.month, count(*) AS orders, sum(f.order_qty) AS ordered, sum(f.quantity_received) AS received
      FROM placed p JOIN purchase_order_fill f ON p.po_id = f.po_id GROUP BY ALL),
s AS (SELECT supplier_id, CAST(date_trunc('month', received_date) AS DATE) AS month, count(*) AS shipments,
             count(*) FILTER (WHERE delay_days > 0) AS late
      FROM curated_shipments GROUP BY ALL)
SELECT coalesce(o.supplier_id, s.supplier_id) AS supplier_id, coalesce(o.month, s.month) AS month,
       coalesce(o.orders, 0) AS orders, coalesce(o.ordered, 0.0) AS ordered_units, coalesce(o.received, 0.0) AS received_units,
       o.received / nullif(o.ordered, 0) AS fill_rate, coalesce(s.shipments, 0) AS shipments,
       coalesce(s.late, 0) AS late_shipments, s.late::DOUBLE / s.shipments AS late_rate
FROM o FULL OUTER JOIN s ON o.supplier_id IS NOT DISTINCT FROM s.supplier_id AND o.month IS NOT DISTINCT FROM s.month
