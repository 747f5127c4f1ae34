SELECT order_id, order_purchase_timestamp, CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
       strftime(order_purchase_timestamp, '%H:%M:%S') AS order_purchase_time,
       day(order_purchase_timestamp) AS order_purchase_day,
       month(order_purchase_timestamp) AS order_purchase_month,
       year(order_purchase_timestamp) AS order_purchase_year
FROM shop_orders
