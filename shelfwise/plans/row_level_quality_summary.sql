-- uses: tagged_inventory
SELECT 'inventory_daily' AS table_name, count(*) FILTER (WHERE failure_reason = '') AS curated_rows,
       count(*) FILTER (WHERE failure_reason <> '') AS quarantined_rows, count(*) AS total_input_rows,
       (count(*) FILTER (WHERE failure_reason = ''))::DOUBLE / nullif(count(*), 0) AS row_pass_rate
FROM tagged_inventory
