SELECT
  CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) END AS event_date,
  store_id, product_id, category, region,
  TRY_CAST(inventory_on_hand AS DOUBLE) AS inventory_on_hand,
  TRY_CAST(units_sold AS DOUBLE) AS units_sold,
  TRY_CAST(units_ordered AS DOUBLE) AS units_ordered,
  TRY_CAST(demand_forecast AS DOUBLE) AS demand_forecast,
  TRY_CAST(price AS DOUBLE) AS price,
  TRY_CAST(discount AS DOUBLE) AS discount,
  CASE WHEN promotion_flag IS NULL THEN NULL ELSE lower(trim(promotion_flag)) IN ('1', 'true', 'yes', 'y') END AS promotion_flag,
  TRY_CAST(available_stock AS DOUBLE) AS available_stock,
  CASE WHEN stockout_flag IS NULL THEN NULL ELSE lower(trim(stockout_flag)) IN ('1', 'true', 'yes', 'y') END AS stockout_flag,
  received_at,
  'run-20260101-0001' AS ingest_run_id,
  TIMESTAMPTZ '2026-01-01 06:00:00+00' AS processed_at
FROM inventory_daily
