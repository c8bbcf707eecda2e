-- uses: latest_dq_status
SELECT CAST(coalesce(sum(total_rules), 0) AS BIGINT) AS rules_checked FROM latest_dq_status
