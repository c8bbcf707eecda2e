-- uses: tagged_inventory, tagged_orders, tagged_shipments
SELECT table_name, year, month, count(*) AS input_rows, count(*) FILTER (WHERE failure_reason <> '') AS quarantined_rows,
       (count(*) FILTER (WHERE failure_reason <> ''))::DOUBLE / count(*) AS quarantine_rate
FROM (
  SELECT 'inventory_daily' AS table_name, year, month, failure_reason FROM tagged_inventory
  UNION ALL SELECT 'purchase_orders', order_year, order_month, failure_reason FROM tagged_orders
  UNION ALL SELECT 'shipments', received_year, received_month, failure_reason FROM tagged_shipments
) t GROUP BY table_name, year, month
