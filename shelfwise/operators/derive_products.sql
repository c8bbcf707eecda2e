-- uses: conform_source_feed
WITH latest AS (
  SELECT product_id, category FROM (
    SELECT product_id, category,
           row_number() OVER (PARTITION BY product_id ORDER BY event_date DESC, store_id DESC, category DESC) AS rk
    FROM conform_source_feed WHERE category IS NOT NULL) x WHERE rk = 1),
agg AS (
  SELECT product_id,
         median(CASE WHEN NOT isnan(price) THEN price END) AS med,
         avg(CASE WHEN NOT isnan(units_sold) THEN units_sold END) AS avg_units_sold
  FROM conform_source_feed GROUP BY product_id)
SELECT a.product_id, 'Product ' || a.product_id AS product_name, coalesce(l.category, 'Unknown') AS category,
       coalesce(round_even(a.med * 100, 0) / 100, 0.0) AS unit_price, a.avg_units_sold,
       CAST(greatest(coalesce(ceil(7 * a.avg_units_sold), 10), 10) AS INTEGER) AS reorder_level,
       CAST(greatest(coalesce(ceil(14 * a.avg_units_sold), 15),
                     greatest(coalesce(ceil(7 * a.avg_units_sold), 10), 10) + 5) AS INTEGER) AS reorder_quantity
FROM agg a LEFT JOIN latest l ON a.product_id = l.product_id
