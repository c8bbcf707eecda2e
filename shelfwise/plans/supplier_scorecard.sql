-- uses: purchase_order_fill, curated_orders, curated_shipments
WITH os AS (SELECT DISTINCT po_id, supplier_id FROM curated_orders),
o AS (SELECT os.supplier_id, count(DISTINCT f.po_id) AS orders, sum(f.order_qty) AS ordered_units,
             sum(f.quantity_received) AS received_units
      FROM purchase_order_fill f JOIN os ON f.po_id = os.po_id GROUP BY os.supplier_id),
s AS (SELECT supplier_id, count(*) AS total_shipments, count(*) FILTER (WHERE delay_days > 0) AS delayed
      FROM curated_shipments GROUP BY supplier_id)
SELECT coalesce(o.supplier_id, s.supplier_id) AS supplier_id, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       coalesce(o.ordered_units, 0.0) AS ordered_units, coalesce(o.received_units, 0.0) AS received_units,
       o.received_units / nullif(o.ordered_units, 0) AS fill_rate,
       CAST(coalesce(s.total_shipments, 0) AS BIGINT) AS total_shipments,
       CAST(coalesce(s.delayed, 0) AS BIGINT) AS delayed_shipments,
       s.delayed::DOUBLE / s.total_shipments AS delay_rate
FROM o FULL OUTER JOIN s ON o.supplier_id = s.supplier_id
