SELECT DISTINCT ON (order_id, payment_sequential) * FROM shop_order_payments
