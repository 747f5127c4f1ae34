WITH landed AS (
    SELECT order_id, CASE
        WHEN order_id NOT IN (SELECT order_id FROM shop_order_payments WHERE order_id IS NOT NULL)
            THEN 'sales_without_payment'
        WHEN order_id NOT IN (SELECT i.order_id FROM shop_order_items i JOIN shop_products p
                              USING (product_id) WHERE p.product_category_name IS NOT NULL
                              AND i.order_id IS NOT NULL)
            THEN 'sales_without_product'
        ELSE 'fct_sales' END AS lands
    FROM shop_orders
),
tagged AS (
    SELECT 'shop_orders' AS source_table, lands AS outcome, NULL::DOUBLE AS amount FROM landed
    UNION ALL
    SELECT 'shop_order_payments', coalesce(lands, 'unknown_order'), payment_value
    FROM shop_order_payments LEFT JOIN landed USING (order_id)
    UNION ALL
    SELECT 'shop_order_reviews', coalesce(lands, 'unknown_order'), NULL
    FROM shop_order_reviews LEFT JOIN landed USING (order_id)
    UNION ALL
    SELECT 'shop_order_items', CASE WHEN lands IS NULL THEN 'unknown_order'
        WHEN p.product_id IS NULL THEN 'unknown_product'
        WHEN p.product_category_name IS NULL THEN 'product_without_category'
        ELSE lands END, price
    FROM shop_order_items i LEFT JOIN landed USING (order_id)
    LEFT JOIN shop_products p ON p.product_id = i.product_id
)
SELECT source_table, outcome, count(*) AS rows, sum(amount) AS amount
FROM tagged GROUP BY source_table, outcome
