WITH e AS (
  SELECT po_id, CASE WHEN count(DISTINCT d) = 1 THEN min(d) END AS expected_delivery_date FROM (
    SELECT po_id, CASE WHEN regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(expected_delivery_date, '%Y-%m-%d') AS DATE) END AS d
    FROM purchase_orders) x
  WHERE d IS NOT NULL AND po_id IS NOT NULL GROUP BY po_id),
s AS (
  SELECT shipment_id, po_id,
         CASE WHEN regexp_full_match(received_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(received_date, '%Y-%m-%d') AS DATE) END AS received_date,
         TRY_CAST(delay_days AS DOUBLE) AS stored_delay_days
  FROM shipments)
SELECT s.shipment_id, s.po_id, s.received_date, e.expected_delivery_date,
       CAST(s.received_date - e.expected_delivery_date AS INTEGER) AS delay_days, s.stored_delay_days,
       s.stored_delay_days <> CAST(s.received_date - e.expected_delivery_date AS DOUBLE) AS is_stale
FROM s LEFT JOIN e ON s.po_id = e.po_id
