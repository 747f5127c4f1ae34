SELECT 'shop_order_items' AS child_table, 'order_id' AS child_column, order_id AS key_value, count(*) AS rows
FROM shop_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL SELECT 'shop_order_payments', 'order_id', order_id, count(*)
FROM shop_order_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL SELECT 'shop_order_reviews', 'order_id', order_id, count(*)
FROM shop_order_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL SELECT 'shop_order_items', 'product_id', product_id, count(*)
FROM shop_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL SELECT 'shop_orders', 'customer_id', customer_id, count(*)
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
