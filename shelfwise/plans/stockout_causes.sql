-- uses: stockout_episodes, curated_orders, curated_shipments
WITH arrived AS (
  SELECT po_id, min(received_date) AS first_received_date FROM curated_shipments WHERE quantity_received > 0 GROUP BY po_id
), traced AS (
  SELECT e.store_id, e.product_id, e.start_date, e.stockout_days, o.po_id, o.supplier_id, o.order_date, o.expected_delivery_date
  FROM stockout_episodes e LEFT JOIN curated_orders o ON o.store_id = e.store_id AND o.product_id = e.product_id
    AND o.order_date <= e.start_date AND o.status IS DISTINCT FROM 'Cancelled'
  QUALIFY row_number() OVER (PARTITION BY e.store_id, e.product_id, e.start_date
    ORDER BY o.order_date DESC NULLS LAST, o.expected_delivery_date DESC NULLS LAST, o.po_id DESC NULLS LAST, o.supplier_id DESC NULLS LAST) = 1
)
SELECT t.*, first_received_date,
       CASE WHEN order_date IS NULL THEN 'no_order' WHEN first_received_date <= start_date THEN 'not_reordered'
            WHEN expected_delivery_date < start_date THEN 'late_delivery' ELSE 'ordered_late' END AS cause
FROM traced t LEFT JOIN arrived USING (po_id)
