WITH pay AS (SELECT order_id, count(*) AS n FROM shop_order_payments GROUP BY order_id),
itm AS (SELECT i.order_id, count(*) AS n FROM shop_order_items i
        JOIN shop_products p ON i.product_id = p.product_id AND p.product_category_name IS NOT NULL
        GROUP BY i.order_id),
rev AS (SELECT order_id, count(*) AS n FROM shop_order_reviews GROUP BY order_id),
x AS (SELECT o.order_id, coalesce(pay.n, 0) AS payments, coalesce(itm.n, 0) AS items,
             coalesce(rev.n, 0) AS reviews
      FROM shop_orders o LEFT JOIN pay USING (order_id) LEFT JOIN itm USING (order_id)
      LEFT JOIN rev USING (order_id))
SELECT order_id, payments, items, reviews,
       greatest(payments, 1) * greatest(items, 1) * greatest(reviews, 1) AS combinations,
       CASE WHEN payments = 0 THEN 'sales_without_payment'
            WHEN items = 0 THEN 'sales_without_product' ELSE 'fct_sales' END AS lands
FROM x
