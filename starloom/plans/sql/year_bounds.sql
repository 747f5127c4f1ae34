SELECT year(min(order_purchase_timestamp)) AS min_year, year(max(order_purchase_timestamp)) AS max_year
FROM shop_orders
