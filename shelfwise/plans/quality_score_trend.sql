SELECT ingest_run_id, table_name, max(checked_at) AS checked_at,
       coalesce((count(*) FILTER (WHERE status = 'PASS'))::DOUBLE
                / nullif(count(*) FILTER (WHERE status IN ('PASS', 'FAIL')), 0), 0.0) AS quality_score,
       count(*) FILTER (WHERE status = 'PASS') AS passed_rules,
       count(*) FILTER (WHERE status = 'FAIL') AS failed_rules
FROM (SELECT DISTINCT * FROM rule_results_log) d
GROUP BY ingest_run_id, table_name
