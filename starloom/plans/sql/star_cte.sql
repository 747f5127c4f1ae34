-- Shared keys of the star schema: numbered sources, dimension keys and every sales combination.
WITH o AS (SELECT *, row_number() OVER () AS o_ord FROM shop_orders),
c AS (SELECT *, row_number() OVER () AS c_ord FROM shop_customers),
p AS (SELECT *, row_number() OVER () AS p_ord FROM shop_products),
i AS (SELECT *, row_number() OVER () AS i_ord FROM shop_order_items),
y AS (SELECT *, row_number() OVER () AS y_ord FROM shop_order_payments),
r AS (SELECT *, row_number() OVER () AS r_ord FROM shop_order_reviews),
dp AS (SELECT *, row_number() OVER (ORDER BY p_ord) AS id_product
       FROM p WHERE product_category_name IS NOT NULL),
np AS (SELECT *, row_number() OVER (ORDER BY p_ord) AS id_product
       FROM p WHERE product_category_name IS NULL),
pt AS (SELECT payment_type, row_number() OVER (ORDER BY min(y_ord)) AS payment_type_id
       FROM y GROUP BY payment_type),
firsts AS (SELECT customer_unique_id, min(c_ord) AS first_ord FROM c GROUP BY customer_unique_id),
persons AS (SELECT f.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
                   c.customer_state, row_number() OVER (ORDER BY f.first_ord) AS id_customer
            FROM firsts f JOIN c ON c.c_ord = f.first_ord),
cal AS (SELECT CAST(unnest(generate_series(
            make_date(min(year(order_purchase_timestamp)), 1, 1),
            make_date(max(year(order_purchase_timestamp)), 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
        FROM o),
slots AS (SELECT cal.d, o.order_id, o.o_ord, o.order_purchase_timestamp
          FROM cal LEFT JOIN o ON CAST(o.order_purchase_timestamp AS DATE) = cal.d),
dates AS (SELECT *, row_number() OVER (ORDER BY d, o_ord NULLS FIRST) AS orders_date_id FROM slots),
ok AS (SELECT o.order_id, o.customer_id, c.customer_unique_id, o.o_ord AS id_order,
              pc.id_customer, dates.orders_date_id
       FROM o LEFT JOIN c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
       LEFT JOIN persons pc ON c.customer_unique_id IS NOT DISTINCT FROM pc.customer_unique_id
       JOIN dates ON dates.order_id = o.order_id),
yk AS (SELECT y.*, pt.payment_type_id FROM y
       LEFT JOIN pt ON y.payment_type IS NOT DISTINCT FROM pt.payment_type),
ik AS (SELECT i.*, dp.id_product FROM i JOIN dp ON i.product_id = dp.product_id),
f AS (SELECT ok.*, yk.payment_type_id, yk.payment_value, yk.payment_installments, yk.y_ord,
             yk.order_id IS NOT NULL AS has_pay, ik.product_id, ik.price, ik.freight_value,
             ik.id_product, ik.i_ord, ik.order_id IS NOT NULL AS has_item, r.review_score, r.r_ord
      FROM ok LEFT JOIN yk ON yk.order_id = ok.order_id
      LEFT JOIN ik ON ik.order_id = ok.order_id
      LEFT JOIN r ON r.order_id = ok.order_id),
fs AS (SELECT *, row_number() OVER (ORDER BY id_order, y_ord, id_product, i_ord, r_ord)
                 AS id_sales FROM f)
