-- uses: star_cte
-- Each declared column rule counted over the ten built tables.
, t_dim_customers AS (SELECT id_customer, CAST(customer_zip_code_prefix AS INTEGER) AS customer_zip_code_prefix, customer_city, customer_state FROM persons)
, t_dim_order_dates AS (SELECT orders_date_id, d AS order_purchase_date, day(d) AS order_purchase_day, month(d) AS order_purchase_month, year(d) AS order_purchase_year FROM dates WHERE order_id IS NOT NULL)
, t_dim_orders AS (SELECT o_ord AS id_order, order_status FROM o)
, t_dim_products AS (SELECT id_product, product_category_name, CAST(trunc(coalesce(CASE WHEN isnan(product_weight_g) THEN NULL ELSE product_weight_g END, 0)) AS BIGINT) AS product_weight_g, CAST(trunc(coalesce(CASE WHEN isnan(product_length_cm) THEN NULL ELSE product_length_cm END, 0)) AS BIGINT) AS product_length_cm, CAST(trunc(coalesce(CASE WHEN isnan(product_height_cm) THEN NULL ELSE product_height_cm END, 0)) AS BIGINT) AS product_height_cm, CAST(trunc(coalesce(CASE WHEN isnan(product_width_cm) THEN NULL ELSE product_width_cm END, 0)) AS BIGINT) AS product_width_cm FROM dp)
, t_dim_order_payments AS (SELECT payment_type_id, payment_type FROM pt)
, t_fct_sales AS (SELECT id_sales, id_order, id_customer, orders_date_id, coalesce(payment_type_id, 0) AS payment_type_id, coalesce(payment_installments, 0) AS payment_installments, coalesce(id_product, 0) AS id_product, coalesce(review_score, 0) AS review_score FROM fs WHERE has_pay AND has_item)
, t_dates_without_sales AS (SELECT orders_date_id, d AS order_purchase_date, day(d) AS order_purchase_day, month(d) AS order_purchase_month, year(d) AS order_purchase_year FROM dates WHERE order_id IS NULL)
, t_sales_without_payment AS (SELECT id_sales, id_order, id_customer, orders_date_id FROM fs WHERE NOT has_pay)
, t_sales_without_product AS (SELECT id_sales, id_order, id_customer, orders_date_id FROM fs WHERE has_pay AND NOT has_item)
, t_products_without_name AS (SELECT id_product, product_category_name FROM np)
SELECT 'dim_customers' AS table_name, 'id_customer' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id_customer IS NULL) AS violations FROM t_dim_customers
UNION ALL SELECT 'dim_customers', 'id_customer', 'int_range', count(*) FILTER (WHERE id_customer < -2147483648 OR id_customer > 2147483647) FROM t_dim_customers
UNION ALL SELECT 'dim_customers', 'customer_zip_code_prefix', 'int_range', count(*) FILTER (WHERE customer_zip_code_prefix < -2147483648 OR customer_zip_code_prefix > 2147483647) FROM t_dim_customers
UNION ALL SELECT 'dim_customers', 'customer_city', 'max_length', count(*) FILTER (WHERE length(customer_city) > 50) FROM t_dim_customers
UNION ALL SELECT 'dim_customers', 'customer_state', 'max_length', count(*) FILTER (WHERE length(customer_state) > 50) FROM t_dim_customers
UNION ALL SELECT 'dim_order_dates' AS table_name, 'orders_date_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE orders_date_id IS NULL) AS violations FROM t_dim_order_dates
UNION ALL SELECT 'dim_order_dates', 'orders_date_id', 'int_range', count(*) FILTER (WHERE orders_date_id < -2147483648 OR orders_date_id > 2147483647) FROM t_dim_order_dates
UNION ALL SELECT 'dim_order_dates', 'order_purchase_day', 'int_range', count(*) FILTER (WHERE order_purchase_day < -2147483648 OR order_purchase_day > 2147483647) FROM t_dim_order_dates
UNION ALL SELECT 'dim_order_dates', 'order_purchase_month', 'int_range', count(*) FILTER (WHERE order_purchase_month < -2147483648 OR order_purchase_month > 2147483647) FROM t_dim_order_dates
UNION ALL SELECT 'dim_order_dates', 'order_purchase_year', 'int_range', count(*) FILTER (WHERE order_purchase_year < -2147483648 OR order_purchase_year > 2147483647) FROM t_dim_order_dates
UNION ALL SELECT 'dim_orders' AS table_name, 'id_order' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id_order IS NULL) AS violations FROM t_dim_orders
UNION ALL SELECT 'dim_orders', 'id_order', 'int_range', count(*) FILTER (WHERE id_order < -2147483648 OR id_order > 2147483647) FROM t_dim_orders
UNION ALL SELECT 'dim_orders' AS table_name, 'order_status' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_status IS NULL) AS violations FROM t_dim_orders
UNION ALL SELECT 'dim_orders', 'order_status', 'max_length', count(*) FILTER (WHERE length(order_status) > 50) FROM t_dim_orders
UNION ALL SELECT 'dim_products' AS table_name, 'id_product' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id_product IS NULL) AS violations FROM t_dim_products
UNION ALL SELECT 'dim_products', 'id_product', 'int_range', count(*) FILTER (WHERE id_product < -2147483648 OR id_product > 2147483647) FROM t_dim_products
UNION ALL SELECT 'dim_products' AS table_name, 'product_category_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_category_name IS NULL) AS violations FROM t_dim_products
UNION ALL SELECT 'dim_products', 'product_category_name', 'max_length', count(*) FILTER (WHERE length(product_category_name) > 60) FROM t_dim_products
UNION ALL SELECT 'dim_products', 'product_weight_g', 'int_range', count(*) FILTER (WHERE product_weight_g < -2147483648 OR product_weight_g > 2147483647) FROM t_dim_products
UNION ALL SELECT 'dim_products', 'product_length_cm', 'int_range', count(*) FILTER (WHERE product_length_cm < -2147483648 OR product_length_cm > 2147483647) FROM t_dim_products
UNION ALL SELECT 'dim_products', 'product_height_cm', 'int_range', count(*) FILTER (WHERE product_height_cm < -2147483648 OR product_height_cm > 2147483647) FROM t_dim_products
UNION ALL SELECT 'dim_products', 'product_width_cm', 'int_range', count(*) FILTER (WHERE product_width_cm < -2147483648 OR product_width_cm > 2147483647) FROM t_dim_products
UNION ALL SELECT 'dim_order_payments' AS table_name, 'payment_type_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE payment_type_id IS NULL) AS violations FROM t_dim_order_payments
UNION ALL SELECT 'dim_order_payments', 'payment_type_id', 'int_range', count(*) FILTER (WHERE payment_type_id < -2147483648 OR payment_type_id > 2147483647) FROM t_dim_order_payments
UNION ALL SELECT 'dim_order_payments' AS table_name, 'payment_type' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE payment_type IS NULL) AS violations FROM t_dim_order_payments
UNION ALL SELECT 'dim_order_payments', 'payment_type', 'max_length', count(*) FILTER (WHERE length(payment_type) > 20) FROM t_dim_order_payments
UNION ALL SELECT 'fct_sales' AS table_name, 'id_sales' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id_sales IS NULL) AS violations FROM t_fct_sales
UNION ALL SELECT 'fct_sales', 'id_sales', 'int_range', count(*) FILTER (WHERE id_sales < -2147483648 OR id_sales > 2147483647) FROM t_fct_sales
UNION ALL SELECT 'fct_sales', 'id_order', 'int_range', count(*) FILTER (WHERE id_order < -2147483648 OR id_order > 2147483647) FROM t_fct_sales
UNION ALL SELECT 'fct_sales', 'id_customer', 'int_range', count(*) FILTER (WHERE id_customer < -2147483648 OR id_customer > 2147483647) FROM t_fct_sales
UNION ALL SELECT 'fct_sales', 'orders_date_id', 'int_range', count(*) FILTER (WHERE orders_date_id < -2147483648 OR orders_date_id > 2147483647) FROM t_fct_sales
UNION ALL SELECT 'fct_sales', 'payment_type_id', 'int_range', count(*) FILTER (WHERE payment_type_id < -2147483648 OR payment_type_id > 2147483647) FROM t_fct_sales
UNION ALL SELECT 'fct_sales', 'payment_installments', 'int_range', count(*) FILTER (WHERE payment_installments < -2147483648 OR payment_installments > 2147483647) FROM t_fct_sales
UNION ALL SELECT 'fct_sales', 'id_product', 'int_range', count(*) FILTER (WHERE id_product < -2147483648 OR id_product > 2147483647) FROM t_fct_sales
UNION ALL SELECT 'fct_sales', 'review_score', 'int_range', count(*) FILTER (WHERE review_score < -2147483648 OR review_score > 2147483647) FROM t_fct_sales
UNION ALL SELECT 'dates_without_sales' AS table_name, 'orders_date_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE orders_date_id IS NULL) AS violations FROM t_dates_without_sales
UNION ALL SELECT 'dates_without_sales', 'orders_date_id', 'int_range', count(*) FILTER (WHERE orders_date_id < -2147483648 OR orders_date_id > 2147483647) FROM t_dates_without_sales
UNION ALL SELECT 'dates_without_sales', 'order_purchase_day', 'int_range', count(*) FILTER (WHERE order_purchase_day < -2147483648 OR order_purchase_day > 2147483647) FROM t_dates_without_sales
UNION ALL SELECT 'dates_without_sales', 'order_purchase_month', 'int_range', count(*) FILTER (WHERE order_purchase_month < -2147483648 OR order_purchase_month > 2147483647) FROM t_dates_without_sales
UNION ALL SELECT 'dates_without_sales', 'order_purchase_year', 'int_range', count(*) FILTER (WHERE order_purchase_year < -2147483648 OR order_purchase_year > 2147483647) FROM t_dates_without_sales
UNION ALL SELECT 'sales_without_payment' AS table_name, 'id_sales' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id_sales IS NULL) AS violations FROM t_sales_without_payment
UNION ALL SELECT 'sales_without_payment', 'id_sales', 'int_range', count(*) FILTER (WHERE id_sales < -2147483648 OR id_sales > 2147483647) FROM t_sales_without_payment
UNION ALL SELECT 'sales_without_payment', 'id_order', 'int_range', count(*) FILTER (WHERE id_order < -2147483648 OR id_order > 2147483647) FROM t_sales_without_payment
UNION ALL SELECT 'sales_without_payment', 'id_customer', 'int_range', count(*) FILTER (WHERE id_customer < -2147483648 OR id_customer > 2147483647) FROM t_sales_without_payment
UNION ALL SELECT 'sales_without_payment', 'orders_date_id', 'int_range', count(*) FILTER (WHERE orders_date_id < -2147483648 OR orders_date_id > 2147483647) FROM t_sales_without_payment
UNION ALL SELECT 'sales_without_product' AS table_name, 'id_sales' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id_sales IS NULL) AS violations FROM t_sales_without_product
UNION ALL SELECT 'sales_without_product', 'id_sales', 'int_range', count(*) FILTER (WHERE id_sales < -2147483648 OR id_sales > 2147483647) FROM t_sales_without_product
UNION ALL SELECT 'sales_without_product', 'id_order', 'int_range', count(*) FILTER (WHERE id_order < -2147483648 OR id_order > 2147483647) FROM t_sales_without_product
UNION ALL SELECT 'sales_without_product', 'id_customer', 'int_range', count(*) FILTER (WHERE id_customer < -2147483648 OR id_customer > 2147483647) FROM t_sales_without_product
UNION ALL SELECT 'sales_without_product', 'orders_date_id', 'int_range', count(*) FILTER (WHERE orders_date_id < -2147483648 OR orders_date_id > 2147483647) FROM t_sales_without_product
UNION ALL SELECT 'products_without_name' AS table_name, 'id_product' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id_product IS NULL) AS violations FROM t_products_without_name
UNION ALL SELECT 'products_without_name', 'id_product', 'int_range', count(*) FILTER (WHERE id_product < -2147483648 OR id_product > 2147483647) FROM t_products_without_name
UNION ALL SELECT 'products_without_name', 'product_category_name', 'max_length', count(*) FILTER (WHERE length(product_category_name) > 60) FROM t_products_without_name
