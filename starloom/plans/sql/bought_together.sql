WITH held AS (SELECT DISTINCT order_id, product_id FROM shop_order_items
              WHERE order_id IN (SELECT order_id FROM shop_orders)),
n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY ALL)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE
           / (a.orders * b.orders) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
