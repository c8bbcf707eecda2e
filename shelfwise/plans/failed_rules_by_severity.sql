SELECT table_name, severity, count(*) AS failed_rule_count, sum(failed_row_count) AS total_failed_rows
FROM rule_results_log WHERE status = 'FAIL' GROUP BY table_name, severity
