-- uses: supplier_delay_rate
SELECT avg(delay_rate) AS avg_delay_rate, 100 * avg(delay_rate) AS avg_delay_rate_pct,
       avg(avg_delay_days) AS avg_delay_days
FROM supplier_delay_rate
