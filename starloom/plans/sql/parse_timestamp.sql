SELECT order_id, order_purchase_timestamp FROM shop_orders
