SELECT o.customer_id, o.order_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, c.customer_unique_id, c.customer_zip_code_prefix,
       c.customer_city, c.customer_state
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
