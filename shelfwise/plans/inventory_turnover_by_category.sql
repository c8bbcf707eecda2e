-- uses: curated_inventory
SELECT category, year, month, CAST(sum(n) AS BIGINT) AS rows, sum(sold) AS units_sold,
       avg(stock) AS avg_inventory_on_hand, sum(sold) / nullif(avg(stock), 0) AS turnover
FROM (SELECT category, year, month, event_date, count(*) AS n, sum(units_sold) AS sold, sum(inventory_on_hand) AS stock
      FROM curated_inventory
      WHERE units_sold IS NOT NULL AND NOT isnan(units_sold) AND inventory_on_hand IS NOT NULL AND NOT isnan(inventory_on_hand)
      GROUP BY category, year, month, event_date)
GROUP BY category, year, month
