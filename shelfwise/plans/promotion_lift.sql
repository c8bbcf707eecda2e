-- uses: curated_inventory
SELECT category, count(*) FILTER (WHERE promotion_flag) AS promo_rows,
       avg(units_sold) FILTER (WHERE promotion_flag) AS promo_avg_units,
       count(*) FILTER (WHERE NOT promotion_flag) AS base_rows,
       avg(units_sold) FILTER (WHERE NOT promotion_flag) AS base_avg_units,
       avg(units_sold) FILTER (WHERE promotion_flag) / nullif(avg(units_sold) FILTER (WHERE NOT promotion_flag), 0) - 1 AS lift
FROM curated_inventory
WHERE promotion_flag IS NOT NULL AND units_sold IS NOT NULL AND NOT isnan(units_sold)
GROUP BY category
