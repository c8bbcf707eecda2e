-- uses: inventory_health, stockout_rate_by_store, stockout_rate_by_category, products_below_reorder_threshold, sales_velocity, inventory_coverage_days, revenue_at_risk, supplier_delay_rate, dq_rule_results, quarantine_summary, dataset_freshness_status, row_count_anomaly, row_level_quality_summary
SELECT 'vw_inventory_health' AS view_name, count(*) AS row_count FROM inventory_health
UNION ALL SELECT 'vw_stockout_rate_by_store', count(*) FROM stockout_rate_by_store
UNION ALL SELECT 'vw_stockout_rate_by_category', count(*) FROM stockout_rate_by_category
UNION ALL SELECT 'vw_products_below_reorder_threshold', count(*) FROM products_below_reorder_threshold
UNION ALL SELECT 'vw_sales_velocity', count(*) FROM sales_velocity
UNION ALL SELECT 'vw_inventory_coverage_days', count(*) FROM inventory_coverage_days
UNION ALL SELECT 'vw_revenue_at_risk', count(*) FROM revenue_at_risk
UNION ALL SELECT 'vw_supplier_delay_rate', count(*) FROM supplier_delay_rate
UNION ALL SELECT 'vw_latest_dq_status', count(DISTINCT table_name) FROM dq_rule_results
UNION ALL SELECT 'vw_failed_rules_by_severity', count(DISTINCT (table_name, severity)) FROM dq_rule_results WHERE status = 'FAIL'
UNION ALL SELECT 'vw_quarantine_summary', count(*) FROM quarantine_summary
UNION ALL SELECT 'vw_quality_score_trend', count(DISTINCT (ingest_run_id, table_name)) FROM dq_rule_results
UNION ALL SELECT 'vw_dataset_freshness_status', count(*) FROM dataset_freshness_status
UNION ALL SELECT 'vw_row_count_anomaly', count(*) FROM row_count_anomaly
UNION ALL SELECT 'vw_row_level_quality_summary', count(*) FROM row_level_quality_summary
