SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS distinct_rows
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL SELECT 'shop_products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products))
UNION ALL SELECT 'shop_order_items', (SELECT count(*) FROM shop_order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_items))
UNION ALL SELECT 'shop_order_payments', (SELECT count(*) FROM shop_order_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_payments))
UNION ALL SELECT 'shop_order_reviews', (SELECT count(*) FROM shop_order_reviews), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_reviews))
)
