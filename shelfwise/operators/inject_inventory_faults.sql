-- uses: conform_source_feed
WITH n AS (SELECT count(*) AS n FROM conform_source_feed),
b AS (SELECT n, greatest(1, CAST(floor(n * 0.02) AS BIGINT)) AS n_bad FROM n),
p AS (SELECT n, n_bad, greatest(1, n_bad // 6) AS per FROM b),
f AS (SELECT name, k, n, n_bad, per FROM p, (VALUES ('null_product_id', 0), ('null_store_id', 1),
        ('negative_inventory_on_hand', 2), ('negative_units_sold', 3), ('non_positive_price', 4),
        ('future_event_date', 5)) v(name, k)),
s AS (SELECT name, k, n, n_bad, CAST(greatest(0, least(per, n - k * per)) AS BIGINT) AS rows FROM f)
SELECT name AS fault_name, rows AS affected_rows FROM s
UNION ALL
SELECT 'duplicate_logical_key_row', CAST(least(max(n), greatest(1, max(n_bad) - sum(rows))) AS BIGINT) FROM s
