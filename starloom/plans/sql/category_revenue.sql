WITH i AS (SELECT DISTINCT * FROM shop_order_items WHERE order_id IN (SELECT order_id FROM shop_orders))
SELECT p.product_category_name, count(*) AS units, count(DISTINCT i.order_id) AS orders,
       sum(i.price) AS revenue, sum(i.freight_value) AS freight
FROM i JOIN shop_products p ON i.product_id = p.product_id
GROUP BY p.product_category_name
