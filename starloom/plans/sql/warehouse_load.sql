-- uses: star_cte
SELECT 'dim_customers' AS table_name, 'loaded' AS status, count(*) AS rows FROM persons
UNION ALL SELECT 'dim_order_dates', 'loaded', count(*) FROM dates WHERE order_id IS NOT NULL
UNION ALL SELECT 'dim_orders', 'loaded', count(*) FROM o
UNION ALL SELECT 'dim_products', 'loaded', count(*) FROM dp
UNION ALL SELECT 'dim_order_payments', 'loaded', count(*) FROM pt
UNION ALL SELECT 'fct_sales', 'loaded', count(*) FROM fs WHERE has_pay AND has_item
UNION ALL SELECT 'dates_without_sales', 'loaded', count(*) FROM dates WHERE order_id IS NULL
UNION ALL SELECT 'sales_without_payment', 'loaded', count(*) FROM fs WHERE NOT has_pay
UNION ALL SELECT 'sales_without_product', 'loaded', count(*) FROM fs WHERE has_pay AND NOT has_item
UNION ALL SELECT 'products_without_name', 'loaded', count(*) FROM np
