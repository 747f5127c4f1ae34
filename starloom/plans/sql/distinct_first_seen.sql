WITH o AS (SELECT *, row_number() OVER () AS o_ord FROM shop_orders)
SELECT order_status, row_number() OVER (ORDER BY min(o_ord)) AS first_seen
FROM o GROUP BY order_status
