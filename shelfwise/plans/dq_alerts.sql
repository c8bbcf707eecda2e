-- uses: quarantine_rate_trend
WITH results AS (
  SELECT ingest_run_id, table_name, rule_name, max(checked_at) AS raised_at, bool_or(status = 'FAIL') AS failed,
         max(failed_row_count)::DOUBLE AS value
  FROM rule_results_log GROUP BY ALL
), ordered AS (
  SELECT *, lag(failed) OVER (PARTITION BY table_name, rule_name ORDER BY raised_at, ingest_run_id) AS failed_before FROM results
)
SELECT 'rule_failure' AS alert_type, ingest_run_id, table_name, rule_name, raised_at, value
FROM ordered WHERE failed AND failed_before IS NOT TRUE
UNION ALL
SELECT 'quarantine_spike', ingest_run_id, table_name, NULL, finished_at, quarantine_rate
FROM quarantine_rate_trend t
WHERE quarantine_rate > 1.3 * (SELECT avg(quarantine_rate) FROM quarantine_rate_trend m WHERE m.table_name = t.table_name)
