-- uses: dq_rule_results
SELECT ingest_run_id, table_name, CAST(count(*) AS BIGINT) AS total_rules,
       CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS passed_rules,
       CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failed_rules,
       count(*) FILTER (WHERE status = 'PASS') / count(*)::DOUBLE AS quality_score,
       '2026-01-01T06:00:00Z' AS checked_at
FROM dq_rule_results GROUP BY ingest_run_id, table_name
