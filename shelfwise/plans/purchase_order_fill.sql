-- uses: curated_orders, curated_shipments
WITH o AS (SELECT po_id, max(order_qty) AS order_qty FROM curated_orders GROUP BY po_id),
r AS (SELECT po_id, count(*) AS n, sum(quantity_received) AS q FROM curated_shipments GROUP BY po_id)
SELECT o.po_id, o.order_qty, CAST(coalesce(r.n, 0) AS BIGINT) AS shipment_count,
       coalesce(r.q, 0.0) AS quantity_received, coalesce(r.q, 0.0) / nullif(o.order_qty, 0) AS fill_ratio,
       coalesce(r.q, 0.0) >= o.order_qty AS fully_received
FROM o LEFT JOIN r ON o.po_id = r.po_id
