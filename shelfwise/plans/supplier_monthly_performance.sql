-- uses: curated_shipments
SELECT supplier_id, received_year, received_month, count(*) AS shipments,
       count(*) FILTER (WHERE delay_days > 0) AS delayed_shipments,
       (count(*) FILTER (WHERE delay_days > 0))::DOUBLE / count(*) AS delay_rate,
       avg(delay_days) AS avg_delay_days, sum(quantity_received) AS quantity_received
FROM curated_shipments GROUP BY supplier_id, received_year, received_month
