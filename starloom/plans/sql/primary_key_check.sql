SELECT 'shop_orders' AS table_name, order_id AS key_value, count(*) AS occurrences
FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL SELECT 'shop_products', product_id, count(*) FROM shop_products
GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL SELECT 'shop_customers', customer_id, count(*) FROM shop_customers
GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL SELECT 'shop_order_reviews', review_id, count(*) FROM shop_order_reviews
GROUP BY review_id HAVING review_id IS NULL OR count(*) > 1
