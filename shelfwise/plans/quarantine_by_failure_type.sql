-- uses: quarantine_summary
SELECT failure_reason, sum(quarantined_rows) AS quarantined_rows FROM quarantine_summary GROUP BY failure_reason
