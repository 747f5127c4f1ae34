SELECT order_id,
       CASE WHEN order_approved_at IS NULL THEN 'no_approval'
            WHEN order_delivered_carrier_date IS NULL THEN 'no_carrier'
            ELSE 'valid' END AS side
FROM shop_orders
