-- uses: star_cte
SELECT 'dimensions' AS table_group, 'dim_customers' AS table_name, count(*) AS rows FROM persons
UNION ALL SELECT 'dimensions', 'dim_order_dates', count(*) FROM dates WHERE order_id IS NOT NULL
UNION ALL SELECT 'dimensions', 'dim_orders', count(*) FROM o
UNION ALL SELECT 'dimensions', 'dim_products', count(*) FROM dp
UNION ALL SELECT 'dimensions', 'dim_order_payments', count(*) FROM pt
UNION ALL SELECT 'fact', 'fct_sales', count(*) FROM fs WHERE has_pay AND has_item
UNION ALL SELECT 'inconsistencies', 'dates_without_sales', count(*) FROM dates WHERE order_id IS NULL
UNION ALL SELECT 'inconsistencies', 'sales_without_payment', count(*) FROM fs WHERE NOT has_pay
UNION ALL SELECT 'inconsistencies', 'sales_without_product', count(*) FROM fs WHERE has_pay AND NOT has_item
UNION ALL SELECT 'inconsistencies', 'products_without_name', count(*) FROM np
