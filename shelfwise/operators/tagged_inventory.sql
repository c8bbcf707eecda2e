-- uses: typed_inventory
SELECT
  t.event_date, t.store_id, t.product_id, t.category, t.region, t.inventory_on_hand, t.units_sold,
  t.units_ordered, t.demand_forecast, t.price, t.discount, t.promotion_flag, t.available_stock,
  t.stockout_flag, t.received_at, t.ingest_run_id, t.processed_at,
  concat_ws('; ',
    CASE WHEN t.event_date IS NULL THEN 'event_date_not_null' END,
    CASE WHEN t.product_id IS NULL OR trim(t.product_id) = '' THEN 'product_id_not_null' END,
    CASE WHEN t.store_id IS NULL OR trim(t.store_id) = '' THEN 'store_id_not_null' END,
    CASE WHEN t.inventory_on_hand < 0 THEN 'inventory_on_hand_non_negative' END,
    CASE WHEN t.units_sold < 0 THEN 'units_sold_non_negative' END,
    CASE WHEN t.price <= 0 THEN 'price_positive' END,
    CASE WHEN count(*) OVER (PARTITION BY t.event_date, t.store_id, t.product_id) > 1 THEN 'duplicate_logical_key' END,
    CASE WHEN t.available_stock <> t.inventory_on_hand - t.units_sold THEN 'available_stock_matches_formula' END,
    CASE WHEN t.stockout_flag <> (t.inventory_on_hand - t.units_sold <= 0) THEN 'stockout_flag_matches_formula' END,
    CASE WHEN t.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = t.product_id)
         THEN 'product_id_exists_in_products' END,
    CASE WHEN t.store_id IS NULL OR NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = t.store_id)
         THEN 'store_id_exists_in_stores' END
  ) AS failure_reason,
  CAST(year(t.event_date) AS INTEGER) AS year,
  CAST(month(t.event_date) AS INTEGER) AS month
FROM typed_inventory t
