SELECT * FROM shop_orders WHERE order_delivered_customer_date IS NULL
