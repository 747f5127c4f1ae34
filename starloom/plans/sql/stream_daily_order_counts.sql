SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS orders
FROM shop_orders GROUP BY 1
