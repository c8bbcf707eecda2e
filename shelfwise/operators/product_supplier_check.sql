SELECT DISTINCT p.product_id, p.supplier_id FROM products p
WHERE p.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = p.supplier_id)
