SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, coalesce(bool_or(customer_id IS NULL), false) AS has_missing FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'customer_unique_id' AS column_name, coalesce(bool_or(customer_unique_id IS NULL), false) AS has_missing FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, coalesce(bool_or(customer_zip_code_prefix IS NULL), false) AS has_missing FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'customer_city' AS column_name, coalesce(bool_or(customer_city IS NULL), false) AS has_missing FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'customer_state' AS column_name, coalesce(bool_or(customer_state IS NULL), false) AS has_missing FROM shop_customers
UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, coalesce(bool_or(order_id IS NULL), false) AS has_missing FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, coalesce(bool_or(customer_id IS NULL), false) AS has_missing FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, coalesce(bool_or(order_status IS NULL), false) AS has_missing FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, coalesce(bool_or(order_purchase_timestamp IS NULL), false) AS has_missing FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, coalesce(bool_or(order_approved_at IS NULL), false) AS has_missing FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, coalesce(bool_or(order_delivered_carrier_date IS NULL), false) AS has_missing FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, coalesce(bool_or(order_delivered_customer_date IS NULL), false) AS has_missing FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, coalesce(bool_or(order_estimated_delivery_date IS NULL), false) AS has_missing FROM shop_orders
UNION ALL SELECT 'shop_products' AS table_name, 'product_id' AS column_name, coalesce(bool_or(product_id IS NULL), false) AS has_missing FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'product_category_name' AS column_name, coalesce(bool_or(product_category_name IS NULL), false) AS has_missing FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'product_name_lenght' AS column_name, coalesce(bool_or(product_name_lenght IS NULL), false) AS has_missing FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'product_description_lenght' AS column_name, coalesce(bool_or(product_description_lenght IS NULL), false) AS has_missing FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'product_photos_qty' AS column_name, coalesce(bool_or(product_photos_qty IS NULL), false) AS has_missing FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'product_weight_g' AS column_name, coalesce(bool_or(product_weight_g IS NULL OR isnan(product_weight_g)), false) AS has_missing FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'product_length_cm' AS column_name, coalesce(bool_or(product_length_cm IS NULL OR isnan(product_length_cm)), false) AS has_missing FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'product_height_cm' AS column_name, coalesce(bool_or(product_height_cm IS NULL OR isnan(product_height_cm)), false) AS has_missing FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'product_width_cm' AS column_name, coalesce(bool_or(product_width_cm IS NULL OR isnan(product_width_cm)), false) AS has_missing FROM shop_products
UNION ALL SELECT 'shop_order_items' AS table_name, 'order_id' AS column_name, coalesce(bool_or(order_id IS NULL), false) AS has_missing FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, 'order_item_id' AS column_name, coalesce(bool_or(order_item_id IS NULL), false) AS has_missing FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, 'product_id' AS column_name, coalesce(bool_or(product_id IS NULL), false) AS has_missing FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, 'seller_id' AS column_name, coalesce(bool_or(seller_id IS NULL), false) AS has_missing FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, 'shipping_limit_date' AS column_name, coalesce(bool_or(shipping_limit_date IS NULL), false) AS has_missing FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, 'price' AS column_name, coalesce(bool_or(price IS NULL OR isnan(price)), false) AS has_missing FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, 'freight_value' AS column_name, coalesce(bool_or(freight_value IS NULL OR isnan(freight_value)), false) AS has_missing FROM shop_order_items
UNION ALL SELECT 'shop_order_payments' AS table_name, 'order_id' AS column_name, coalesce(bool_or(order_id IS NULL), false) AS has_missing FROM shop_order_payments
UNION ALL SELECT 'shop_order_payments' AS table_name, 'payment_sequential' AS column_name, coalesce(bool_or(payment_sequential IS NULL), false) AS has_missing FROM shop_order_payments
UNION ALL SELECT 'shop_order_payments' AS table_name, 'payment_type' AS column_name, coalesce(bool_or(payment_type IS NULL), false) AS has_missing FROM shop_order_payments
UNION ALL SELECT 'shop_order_payments' AS table_name, 'payment_installments' AS column_name, coalesce(bool_or(payment_installments IS NULL), false) AS has_missing FROM shop_order_payments
UNION ALL SELECT 'shop_order_payments' AS table_name, 'payment_value' AS column_name, coalesce(bool_or(payment_value IS NULL OR isnan(payment_value)), false) AS has_missing FROM shop_order_payments
UNION ALL SELECT 'shop_order_reviews' AS table_name, 'review_id' AS column_name, coalesce(bool_or(review_id IS NULL), false) AS has_missing FROM shop_order_reviews
UNION ALL SELECT 'shop_order_reviews' AS table_name, 'order_id' AS column_name, coalesce(bool_or(order_id IS NULL), false) AS has_missing FROM shop_order_reviews
UNION ALL SELECT 'shop_order_reviews' AS table_name, 'review_score' AS column_name, coalesce(bool_or(review_score IS NULL), false) AS has_missing FROM shop_order_reviews
UNION ALL SELECT 'shop_order_reviews' AS table_name, 'review_comment_title' AS column_name, coalesce(bool_or(review_comment_title IS NULL), false) AS has_missing FROM shop_order_reviews
UNION ALL SELECT 'shop_order_reviews' AS table_name, 'review_comment_message' AS column_name, coalesce(bool_or(review_comment_message IS NULL), false) AS has_missing FROM shop_order_reviews
UNION ALL SELECT 'shop_order_reviews' AS table_name, 'review_creation_date' AS column_name, coalesce(bool_or(review_creation_date IS NULL), false) AS has_missing FROM shop_order_reviews
UNION ALL SELECT 'shop_order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, coalesce(bool_or(review_answer_timestamp IS NULL), false) AS has_missing FROM shop_order_reviews
