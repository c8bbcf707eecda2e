SELECT (SELECT count(*) FROM inventory_daily) AS inventory_rows, (SELECT count(*) FROM stores) AS store_rows,
       (SELECT count(*) FROM products) AS product_rows, (SELECT count(*) FROM suppliers) AS supplier_rows,
       (SELECT count(*) FROM purchase_orders) AS purchase_order_rows, (SELECT count(*) FROM shipments) AS shipment_rows,
       (SELECT count(DISTINCT store_id) FROM inventory_daily) AS inventory_stores,
       (SELECT count(DISTINCT product_id) FROM inventory_daily) AS inventory_products,
       (SELECT count(*) FROM inventory_daily)
         - (SELECT count(*) FROM (SELECT DISTINCT event_date, store_id, product_id FROM inventory_daily) k) AS duplicate_inventory_keys,
       (SELECT count(store_id) - count(DISTINCT store_id) FROM stores) AS duplicate_store_ids,
       (SELECT count(product_id) - count(DISTINCT product_id) FROM products) AS duplicate_product_ids
