-- uses: curated_shipments
SELECT s.supplier_id, n.supplier_name, count(*) AS total_shipments,
       count(*) FILTER (WHERE s.delay_days > 0) AS delayed_shipments, avg(s.delay_days) AS avg_delay_days,
       (count(*) FILTER (WHERE s.delay_days > 0))::DOUBLE / count(*) AS delay_rate
FROM curated_shipments s
LEFT JOIN (SELECT DISTINCT supplier_id, supplier_name FROM suppliers) n ON s.supplier_id = n.supplier_id
GROUP BY s.supplier_id, n.supplier_name
