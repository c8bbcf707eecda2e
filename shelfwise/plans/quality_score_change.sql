-- uses: quality_score_trend
SELECT ingest_run_id, table_name, checked_at,
       CAST(row_number() OVER w AS INTEGER) AS run_index, quality_score,
       lag(quality_score) OVER w AS previous_quality_score,
       quality_score - lag(quality_score) OVER w AS score_change
FROM quality_score_trend
WINDOW w AS (PARTITION BY table_name ORDER BY checked_at, ingest_run_id)
