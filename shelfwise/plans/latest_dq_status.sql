WITH latest AS (SELECT table_name, max(checked_at) AS latest_checked_at FROM rule_results_log GROUP BY ALL)
SELECT l.table_name, l.latest_checked_at, count(*) AS total_rules,
       count(*) FILTER (WHERE r.status = 'PASS') AS passed_rules,
       count(*) FILTER (WHERE r.status = 'FAIL') AS failed_rules,
       (count(*) FILTER (WHERE r.status = 'PASS'))::DOUBLE / count(*) AS quality_score
FROM latest l JOIN rule_results_log r ON r.table_name = l.table_name AND r.checked_at = l.latest_checked_at
GROUP BY l.table_name, l.latest_checked_at
