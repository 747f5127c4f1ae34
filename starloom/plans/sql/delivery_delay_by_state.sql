SELECT c.customer_state, count(*) AS delivered,
       avg(epoch(o.order_delivered_customer_date) - epoch(o.order_purchase_timestamp)) / 86400.0 AS mean_days,
       avg(CASE WHEN CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)
                THEN 1.0 ELSE 0.0 END) AS late_share
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE lower(trim(o.order_status)) = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY c.customer_state
