-- uses: curated_orders, curated_shipments
WITH declared AS (SELECT supplier_id, max(TRY_CAST(lead_time_days AS INTEGER)) AS d FROM suppliers GROUP BY supplier_id),
planned AS (SELECT supplier_id, avg(expected_delivery_date - order_date) AS p FROM curated_orders GROUP BY supplier_id),
po AS (SELECT po_id, min(order_date) AS order_date FROM curated_orders WHERE order_date IS NOT NULL
       GROUP BY po_id HAVING count(DISTINCT order_date) = 1),
actual AS (SELECT s.supplier_id, avg(s.received_date - po.order_date) AS a
           FROM curated_shipments s JOIN po ON s.po_id = po.po_id WHERE s.received_date IS NOT NULL
           GROUP BY s.supplier_id)
SELECT d.supplier_id, d.d AS declared_lead_time_days, p.p AS planned_lead_days, a.a AS actual_lead_days,
       a.a - d.d AS drift_days
FROM declared d LEFT JOIN planned p ON d.supplier_id = p.supplier_id LEFT JOIN actual a ON d.supplier_id = a.supplier_id
