WITH i AS (SELECT DISTINCT * FROM shop_order_items WHERE order_id IN (SELECT order_id FROM shop_orders)),
per_product AS (SELECT product_id, count(*) AS units, sum(price) AS revenue FROM i GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank, product_id, units, revenue
FROM per_product ORDER BY units DESC, product_id LIMIT 10
