SELECT order_id, CAST(order_estimated_delivery_date AS DATE) AS estimated_date,
       day(order_estimated_delivery_date) AS estimated_day,
       month(order_estimated_delivery_date) AS estimated_month,
       year(order_estimated_delivery_date) AS estimated_year
FROM shop_orders
