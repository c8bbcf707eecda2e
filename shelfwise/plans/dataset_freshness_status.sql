-- uses: curated_inventory
SELECT 'inventory_daily' AS table_name, max(event_date) AS latest_event_date, DATE '2026-01-01' AS as_of_date,
       CAST(DATE '2026-01-01' - max(event_date) AS INTEGER) AS days_since_latest_data,
       CASE WHEN DATE '2026-01-01' - max(event_date) <= 2 THEN 'Fresh' ELSE 'Stale' END AS freshness_status
FROM curated_inventory
HAVING count(*) > 0
