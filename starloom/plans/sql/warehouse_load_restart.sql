-- uses: star_cte
SELECT table_name, CASE WHEN pos <= 4 AND rows > 0 THEN 'rejected' ELSE 'loaded' END AS status, rows FROM (
SELECT 1 AS pos, 'dim_customers' AS table_name, count(*) AS rows FROM persons
UNION ALL SELECT 2, 'dim_order_dates', count(*) FROM dates WHERE order_id IS NOT NULL
UNION ALL SELECT 3, 'dim_orders', count(*) FROM o
UNION ALL SELECT 4, 'dim_products', count(*) FROM dp
UNION ALL SELECT 5, 'dim_order_payments', count(*) FROM pt
UNION ALL SELECT 6, 'fct_sales', count(*) FROM fs WHERE has_pay AND has_item
UNION ALL SELECT 7, 'dates_without_sales', count(*) FROM dates WHERE order_id IS NULL
UNION ALL SELECT 8, 'sales_without_payment', count(*) FROM fs WHERE NOT has_pay
UNION ALL SELECT 9, 'sales_without_product', count(*) FROM fs WHERE has_pay AND NOT has_item
UNION ALL SELECT 10, 'products_without_name', count(*) FROM np)
