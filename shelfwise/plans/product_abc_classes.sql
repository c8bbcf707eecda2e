-- uses: curated_inventory
WITH products AS (
  SELECT product_id, coalesce(sum(units_sold * price) FILTER (WHERE NOT isnan(units_sold * price)), 0.0) AS revenue
  FROM curated_inventory GROUP BY product_id
), shares AS (
  SELECT product_id, revenue, row_number() OVER w AS revenue_rank,
         sum(revenue) OVER w / nullif(sum(revenue) OVER (), 0) AS cumulative_share
  FROM products WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT *, CASE WHEN cumulative_share IS NULL THEN 'C' WHEN coalesce(lag(cumulative_share) OVER w, 0) < 0.8 THEN 'A'
               WHEN lag(cumulative_share) OVER w < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares WINDOW w AS (ORDER BY revenue_rank)
