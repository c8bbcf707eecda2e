-- uses: tagged_inventory, tagged_orders, tagged_shipments
SELECT table_name, failure_reason, count(*) AS quarantined_rows FROM (
  SELECT 'inventory_daily' AS table_name, failure_reason FROM tagged_inventory WHERE failure_reason <> ''
  UNION ALL SELECT 'purchase_orders', failure_reason FROM tagged_orders WHERE failure_reason <> ''
  UNION ALL SELECT 'shipments', failure_reason FROM tagged_shipments WHERE failure_reason <> ''
) q GROUP BY table_name, failure_reason
