SELECT row_number() OVER () AS id_order, * FROM shop_orders
