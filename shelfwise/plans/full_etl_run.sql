-- uses: tagged_inventory, tagged_orders, tagged_shipments
SELECT 'inventory_daily' AS table_name, count(*) AS input_rows,
       count(*) FILTER (WHERE failure_reason = '') AS curated_rows,
       count(*) FILTER (WHERE failure_reason <> '') AS quarantined_rows
FROM tagged_inventory
UNION ALL
SELECT 'purchase_orders', count(*), count(*) FILTER (WHERE failure_reason = ''),
       count(*) FILTER (WHERE failure_reason <> '') FROM tagged_orders
UNION ALL
SELECT 'shipments', count(*), count(*) FILTER (WHERE failure_reason = ''),
       count(*) FILTER (WHERE failure_reason <> '') FROM tagged_shipments
