SELECT CAST(unnest(generate_series(CAST(min(order_purchase_timestamp) AS DATE),
                                   CAST(max(order_purchase_timestamp) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
FROM shop_orders
