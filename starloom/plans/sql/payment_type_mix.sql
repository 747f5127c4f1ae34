WITH p AS (SELECT DISTINCT * FROM shop_order_payments
           WHERE order_id IN (SELECT order_id FROM shop_orders)),
paying AS (SELECT count(DISTINCT order_id) AS n FROM p)
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       sum(payment_value) AS total_value, count(DISTINCT order_id) / any_value(paying.n) AS order_share
FROM p, paying GROUP BY payment_type
