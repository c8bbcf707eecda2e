-- uses: failed_rules_by_severity
SELECT severity, sum(failed_rule_count) AS failed_rule_count, sum(total_failed_rows) AS total_failed_rows
FROM failed_rules_by_severity GROUP BY severity
