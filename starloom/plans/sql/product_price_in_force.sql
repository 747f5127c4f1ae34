WITH units AS (SELECT i.*, o.order_purchase_timestamp AS sold_at
               FROM (SELECT DISTINCT * FROM shop_order_items) i JOIN shop_orders o USING (order_id)),
moments AS (SELECT product_id, sold_at, max(price) AS price FROM units GROUP BY ALL),
earlier AS (SELECT product_id, sold_at, lag(sold_at) OVER w AS last_sold_at, lag(price) OVER w AS last_price
            FROM moments WINDOW w AS (PARTITION BY product_id ORDER BY sold_at))
SELECT order_id, order_item_id, product_id, price, sold_at, last_sold_at, last_price
FROM units JOIN earlier USING (product_id, sold_at)
