WITH o AS (SELECT *, row_number() OVER () AS o_ord FROM shop_orders),
m AS (SELECT order_id, order_purchase_timestamp,
             max(order_purchase_timestamp) OVER (ORDER BY o_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
      FROM o)
SELECT order_id, order_purchase_timestamp, high_mark,
       CAST(floor(epoch(high_mark) - epoch(order_purchase_timestamp)) AS BIGINT) AS behind_seconds
FROM m WHERE order_purchase_timestamp < high_mark
