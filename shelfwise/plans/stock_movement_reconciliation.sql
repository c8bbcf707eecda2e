-- uses: curated_inventory, curated_shipments
WITH reports AS (
  SELECT event_date, store_id, product_id, inventory_on_hand,
         lag(event_date) OVER w AS previous_event_date, lag(available_stock) OVER w AS previous_available_stock
  FROM curated_inventory WINDOW w AS (PARTITION BY store_id, product_id ORDER BY event_date)
), received AS (
  SELECT r.event_date, r.store_id, r.product_id, coalesce(sum(s.quantity_received), 0.0) AS received_units
  FROM reports r LEFT JOIN curated_shipments s ON s.store_id = r.store_id AND s.product_id = r.product_id
    AND s.received_date > r.previous_event_date AND s.received_date <= r.event_date
  GROUP BY ALL
)
SELECT event_date, store_id, product_id, previous_event_date, previous_available_stock, received_units, inventory_on_hand,
       previous_available_stock + received_units AS expected_on_hand,
       inventory_on_hand - (previous_available_stock + received_units) AS unexplained_units
FROM reports JOIN received USING (event_date, store_id, product_id)
WHERE previous_event_date IS NOT NULL
