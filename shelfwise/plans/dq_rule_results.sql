-- uses: tagged_inventory, tagged_orders, tagged_shipments, rule_catalog
WITH reasons AS (
  SELECT 'inventory_daily' AS table_name, failure_reason FROM tagged_inventory
  UNION ALL SELECT 'purchase_orders', failure_reason FROM tagged_orders
  UNION ALL SELECT 'shipments', failure_reason FROM tagged_shipments
),
hits AS (
  SELECT table_name, unnest(string_split(failure_reason, '; ')) AS rule_name
  FROM reasons WHERE failure_reason <> ''
),
counts AS (SELECT table_name, rule_name, count(*) AS n FROM hits GROUP BY ALL)
SELECT 'run-20260101-0001' AS ingest_run_id, r.table_name, r.rule_name, 'PySpark' AS engine, r.severity,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS failed_row_count,
       '2026-01-01T06:00:00Z' AS checked_at
FROM rule_catalog r LEFT JOIN counts c USING (table_name, rule_name)
