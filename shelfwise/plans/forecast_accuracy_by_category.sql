-- uses: curated_inventory
SELECT category, count(*) AS rows, sum(units_sold) AS total_units_sold, sum(demand_forecast) AS total_forecast,
       sum(abs(demand_forecast - units_sold)) AS abs_error,
       sum(abs(demand_forecast - units_sold)) / nullif(sum(units_sold), 0) AS wape,
       (sum(demand_forecast) - sum(units_sold)) / nullif(sum(units_sold), 0) AS bias
FROM curated_inventory
WHERE units_sold IS NOT NULL AND NOT isnan(units_sold) AND demand_forecast IS NOT NULL AND NOT isnan(demand_forecast)
GROUP BY category
