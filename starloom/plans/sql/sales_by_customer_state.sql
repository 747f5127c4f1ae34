WITH homes AS (
    SELECT customer_unique_id, arg_min(customer_state, pos) AS customer_state
    FROM (SELECT *, row_number() OVER () AS pos FROM shop_customers)
    GROUP BY customer_unique_id
),
units AS (
    SELECT DISTINCT i.* FROM shop_order_items i
    JOIN shop_products p ON p.product_id = i.product_id AND p.product_category_name IS NOT NULL
)
SELECT h.customer_state,
       count(DISTINCT o.order_id) AS orders,
       count(DISTINCT c.customer_unique_id) AS persons,
       sum(u.price) AS item_value
FROM units u
JOIN shop_orders o ON o.order_id = u.order_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN homes h ON h.customer_unique_id = c.customer_unique_id
WHERE o.order_id IN (SELECT order_id FROM shop_order_payments)
GROUP BY h.customer_state
