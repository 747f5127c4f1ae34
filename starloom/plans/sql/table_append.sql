SELECT row_number() OVER () AS id_order, order_status FROM shop_orders
