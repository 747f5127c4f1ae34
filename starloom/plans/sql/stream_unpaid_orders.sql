SELECT order_id, order_purchase_timestamp, order_purchase_timestamp + INTERVAL 36 HOUR AS deadline
FROM shop_orders o
WHERE NOT (coalesce(order_approved_at, order_purchase_timestamp) <= order_purchase_timestamp + INTERVAL 36 HOUR
           AND EXISTS (FROM shop_order_payments p WHERE p.order_id = o.order_id))
