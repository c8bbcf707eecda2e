-- uses: conform_source_feed
WITH c AS (SELECT store_id, region, count(*) AS n FROM conform_source_feed WHERE region IS NOT NULL GROUP BY ALL),
best AS (SELECT store_id, region, row_number() OVER (PARTITION BY store_id ORDER BY n DESC, region) AS rk FROM c)
SELECT s.store_id, 'Store ' || s.store_id AS store_name, b.region
FROM (SELECT DISTINCT store_id FROM conform_source_feed) s LEFT JOIN best b ON b.store_id = s.store_id AND b.rk = 1
