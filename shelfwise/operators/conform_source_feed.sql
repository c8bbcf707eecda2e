SELECT * FROM (
  SELECT
    CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) END AS event_date,
    nullif(regexp_replace(store_id, '^\s+|\s+$', '', 'g'), '') AS store_id,
    nullif(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '') AS product_id,
    nullif(regexp_replace(category, '^\s+|\s+$', '', 'g'), '') AS category,
    nullif(regexp_replace(region, '^\s+|\s+$', '', 'g'), '') AS region,
    TRY_CAST(inventory_level AS DOUBLE) AS inventory_on_hand,
    TRY_CAST(units_sold AS DOUBLE) AS units_sold,
    TRY_CAST(units_ordered AS DOUBLE) AS units_ordered,
    TRY_CAST(demand_forecast AS DOUBLE) AS demand_forecast,
    TRY_CAST(price AS DOUBLE) AS price,
    TRY_CAST(discount AS DOUBLE) AS discount,
    coalesce(lower(trim(holiday_promotion)) IN ('1', 'true', 'yes', 'y'), false) AS promotion_flag,
    TRY_CAST(inventory_level AS DOUBLE) - TRY_CAST(units_sold AS DOUBLE) AS available_stock,
    coalesce(TRY_CAST(inventory_level AS DOUBLE) - TRY_CAST(units_sold AS DOUBLE) <= 0, false) AS stockout_flag
  FROM source_feed) f
WHERE event_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
