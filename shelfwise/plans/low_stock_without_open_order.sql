-- uses: products_below_reorder_threshold, curated_orders
SELECT b.*,
       CAST(b.event_date - (SELECT max(o.order_date) FROM curated_orders o
                            WHERE o.store_id = b.store_id AND o.product_id = b.product_id
                              AND o.order_date <= b.event_date) AS INTEGER) AS days_since_last_order
FROM products_below_reorder_threshold b
WHERE NOT EXISTS (
  SELECT 1 FROM curated_orders o
  WHERE o.store_id = b.store_id AND o.product_id = b.product_id AND o.status IS DISTINCT FROM 'Cancelled'
    AND o.order_date <= b.event_date AND b.event_date <= o.expected_delivery_date)
