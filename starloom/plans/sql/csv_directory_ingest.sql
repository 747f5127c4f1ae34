SELECT 'df_customers' AS table_name, 'shop_customers_dataset.csv' AS file_name, count(*) AS rows FROM shop_customers
UNION ALL SELECT 'df_orders', 'shop_orders_dataset.csv', count(*) FROM shop_orders
UNION ALL SELECT 'df_products', 'shop_products_dataset.csv', count(*) FROM shop_products
UNION ALL SELECT 'df_order_items', 'shop_order_items_dataset.csv', count(*) FROM shop_order_items
UNION ALL SELECT 'df_order_payments', 'shop_order_payments_dataset.csv', count(*) FROM shop_order_payments
UNION ALL SELECT 'df_order_reviews', 'shop_order_reviews_dataset.csv', count(*) FROM shop_order_reviews
