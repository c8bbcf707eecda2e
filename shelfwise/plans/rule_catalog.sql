SELECT * FROM (VALUES
  ('inventory_daily', 'event_date_not_null', 'Critical'),
  ('inventory_daily', 'product_id_not_null', 'Critical'),
  ('inventory_daily', 'store_id_not_null', 'Critical'),
  ('inventory_daily', 'inventory_on_hand_non_negative', 'Critical'),
  ('inventory_daily', 'units_sold_non_negative', 'Medium'),
  ('inventory_daily', 'price_positive', 'Critical'),
  ('inventory_daily', 'duplicate_logical_key', 'High'),
  ('inventory_daily', 'available_stock_matches_formula', 'High'),
  ('inventory_daily', 'stockout_flag_matches_formula', 'High'),
  ('inventory_daily', 'product_id_exists_in_products', 'Critical'),
  ('inventory_daily', 'store_id_exists_in_stores', 'Critical'),
  ('purchase_orders', 'po_id_not_null', 'Critical'),
  ('purchase_orders', 'product_id_exists_in_products', 'Critical'),
  ('purchase_orders', 'store_id_exists_in_stores', 'Critical'),
  ('purchase_orders', 'supplier_id_exists_in_suppliers', 'Critical'),
  ('purchase_orders', 'expected_delivery_not_before_order_date', 'High'),
  ('purchase_orders', 'order_qty_positive', 'Medium'),
  ('shipments', 'shipment_id_not_null', 'Critical'),
  ('shipments', 'po_id_exists_in_purchase_orders', 'Critical'),
  ('shipments', 'supplier_id_exists_in_suppliers', 'Critical'),
  ('shipments', 'product_id_exists_in_products', 'Critical'),
  ('shipments', 'store_id_exists_in_stores', 'Critical'),
  ('shipments', 'received_date_not_before_shipped_date', 'High'),
  ('shipments', 'quantity_received_non_negative', 'Medium')
) AS r(table_name, rule_name, severity)
