SELECT ingest_run_id, table_name, finished_at, input_rows, quarantined_rows,
       quarantined_rows / nullif(input_rows, 0)::DOUBLE AS quarantine_rate
FROM run_counts_log
QUALIFY row_number() OVER (PARTITION BY ingest_run_id, table_name
  ORDER BY finished_at DESC, input_rows DESC, quarantined_rows DESC NULLS LAST) = 1
