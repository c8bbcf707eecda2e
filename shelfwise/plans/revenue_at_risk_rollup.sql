-- uses: revenue_at_risk
SELECT CAST(CASE grouping(s.region, r.category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS grouping_level,
       s.region, r.category, count(*) AS items, sum(r.stockout_days) AS stockout_days,
       sum(r.estimated_revenue_at_risk) AS revenue_at_risk
FROM revenue_at_risk r LEFT JOIN (SELECT DISTINCT store_id, region FROM stores) s ON r.store_id = s.store_id
GROUP BY ROLLUP (s.region, r.category)
