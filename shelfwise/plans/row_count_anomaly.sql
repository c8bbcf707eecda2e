-- uses: curated_inventory
WITH daily AS (SELECT event_date, count(*) AS row_count FROM curated_inventory GROUP BY event_date),
mean AS (SELECT avg(row_count) AS avg_daily_row_count FROM daily)
SELECT d.event_date, d.row_count, m.avg_daily_row_count, d.row_count / m.avg_daily_row_count AS row_count_ratio,
       CASE WHEN d.row_count / m.avg_daily_row_count < 0.7 OR d.row_count / m.avg_daily_row_count > 1.3
            THEN 'Possible Anomaly' ELSE 'Normal' END AS anomaly_status
FROM daily d CROSS JOIN mean m
