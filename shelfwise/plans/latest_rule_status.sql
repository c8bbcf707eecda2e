WITH latest AS (
  SELECT table_name, rule_name, max(checked_at) AS latest_checked_at FROM rule_results_log GROUP BY ALL
)
SELECT l.table_name, l.rule_name, l.latest_checked_at,
       CASE WHEN bool_or(r.status = 'FAIL') THEN 'FAIL' ELSE min(r.status) END AS status,
       max(r.failed_row_count) AS failed_row_count
FROM latest l JOIN rule_results_log r
  ON r.table_name = l.table_name AND r.rule_name = l.rule_name AND r.checked_at = l.latest_checked_at
GROUP BY l.table_name, l.rule_name, l.latest_checked_at
