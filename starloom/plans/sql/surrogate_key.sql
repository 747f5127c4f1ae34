SELECT row_number() OVER () AS order_payments_id, * FROM shop_order_payments
