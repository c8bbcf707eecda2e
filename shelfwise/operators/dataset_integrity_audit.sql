SELECT * FROM (VALUES
 ('stores_missing_from_inventory', (SELECT count(DISTINCT store_id) FROM stores s WHERE s.store_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM inventory_daily i WHERE i.store_id = s.store_id))),
 ('products_missing_from_inventory', (SELECT count(DISTINCT product_id) FROM products p WHERE p.product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM inventory_daily i WHERE i.product_id = p.product_id))),
 ('products_with_unknown_supplier', (SELECT count(*) FROM products p WHERE p.supplier_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = p.supplier_id))),
 ('negative_reorder_level', (SELECT count(*) FROM products WHERE TRY_CAST(reorder_level AS DOUBLE) < 0)),
 ('non_positive_reorder_quantity', (SELECT count(*) FROM products WHERE TRY_CAST(reorder_quantity AS DOUBLE) <= 0)),
 ('non_positive_order_qty', (SELECT count(*) FROM purchase_orders WHERE TRY_CAST(order_qty AS DOUBLE) <= 0)),
 ('negative_quantity_received', (SELECT count(*) FROM shipments WHERE TRY_CAST(quantity_received AS DOUBLE) < 0)),
 ('orders_with_unknown_store', (SELECT count(*) FROM purchase_orders o WHERE o.store_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = o.store_id))),
 ('orders_with_unknown_product', (SELECT count(*) FROM purchase_orders o WHERE o.product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id))),
 ('orders_with_unknown_supplier', (SELECT count(*) FROM purchase_orders o WHERE o.supplier_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = o.supplier_id))),
 ('shipments_with_unknown_order', (SELECT count(*) FROM shipments h WHERE h.po_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.po_id = h.po_id))),
 ('surplus_store_ids', (SELECT count(store_id) - count(DISTINCT store_id) FROM stores)),
 ('surplus_product_ids', (SELECT count(product_id) - count(DISTINCT product_id) FROM products)),
 ('surplus_supplier_ids', (SELECT count(supplier_id) - count(DISTINCT supplier_id) FROM suppliers)),
 ('surplus_po_ids', (SELECT count(po_id) - count(DISTINCT po_id) FROM purchase_orders)),
 ('surplus_shipment_ids', (SELECT count(shipment_id) - count(DISTINCT shipment_id) FROM shipments))
) AS t(check_name, violation_count)
