SELECT 'shop_orders' AS table_name, 'order_id' AS key_column,
       count(*) - count(DISTINCT order_id) - CASE WHEN count(*) > count(order_id) THEN 1 ELSE 0 END AS duplicates
FROM shop_orders
UNION ALL SELECT 'shop_products', 'product_id',
       count(*) - count(DISTINCT product_id) - CASE WHEN count(*) > count(product_id) THEN 1 ELSE 0 END
FROM shop_products
UNION ALL SELECT 'shop_customers', 'customer_id',
       count(*) - count(DISTINCT customer_id) - CASE WHEN count(*) > count(customer_id) THEN 1 ELSE 0 END
FROM shop_customers
UNION ALL SELECT 'shop_customers', 'customer_unique_id',
       count(*) - count(DISTINCT customer_unique_id) - CASE WHEN count(*) > count(customer_unique_id) THEN 1 ELSE 0 END
FROM shop_customers
UNION ALL SELECT 'shop_order_reviews', 'review_id',
       count(*) - count(DISTINCT review_id) - CASE WHEN count(*) > count(review_id) THEN 1 ELSE 0 END
FROM shop_order_reviews
UNION ALL SELECT 'shop_order_items', 'order_id',
       count(*) - count(DISTINCT order_id) - CASE WHEN count(*) > count(order_id) THEN 1 ELSE 0 END
FROM shop_order_items
