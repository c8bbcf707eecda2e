-- uses: typed_inventory
SELECT rule_name, CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status, CAST(n AS BIGINT) AS failed_row_count FROM (
  SELECT 'product_id_complete' AS rule_name, count(*) FILTER (WHERE product_id IS NULL) AS n FROM typed_inventory
  UNION ALL SELECT 'store_id_complete', count(*) FILTER (WHERE store_id IS NULL) FROM typed_inventory
  UNION ALL SELECT 'event_date_complete', count(*) FILTER (WHERE event_date IS NULL) FROM typed_inventory
  UNION ALL SELECT 'inventory_on_hand_non_negative', count(*) FILTER (WHERE inventory_on_hand < 0) FROM typed_inventory
  UNION ALL SELECT 'units_sold_non_negative', count(*) FILTER (WHERE units_sold < 0) FROM typed_inventory
  UNION ALL SELECT 'units_ordered_non_negative', count(*) FILTER (WHERE units_ordered < 0) FROM typed_inventory
  UNION ALL SELECT 'price_positive', count(*) FILTER (WHERE price <= 0) FROM typed_inventory
) c
