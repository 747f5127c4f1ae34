-- uses: star_cte
SELECT table_name, CASE WHEN rows > 0 THEN 'rejected' ELSE 'loaded' END AS status, rows FROM (
SELECT 'dim_customers' AS table_name, count(*) AS rows FROM persons
UNION ALL SELECT 'dim_order_dates', count(*) FROM dates WHERE order_id IS NOT NULL
UNION ALL SELECT 'dim_orders', count(*) FROM o
UNION ALL SELECT 'dim_products', count(*) FROM dp
UNION ALL SELECT 'dim_order_payments', count(*) FROM pt
UNION ALL SELECT 'fct_sales', count(*) FROM fs WHERE has_pay AND has_item
UNION ALL SELECT 'dates_without_sales', count(*) FROM dates WHERE order_id IS NULL
UNION ALL SELECT 'sales_without_payment', count(*) FROM fs WHERE NOT has_pay
UNION ALL SELECT 'sales_without_product', count(*) FROM fs WHERE has_pay AND NOT has_item
UNION ALL SELECT 'products_without_name', count(*) FROM np)
