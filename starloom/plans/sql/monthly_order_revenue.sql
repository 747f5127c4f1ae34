WITH o AS (SELECT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM shop_orders),
i AS (SELECT DISTINCT * FROM shop_order_items),
per_month AS (SELECT month, count(*) AS orders FROM o GROUP BY month),
sold AS (SELECT o.month, count(*) AS units, sum(i.price) AS item_value, sum(i.freight_value) AS freight
         FROM i JOIN o ON i.order_id = o.order_id GROUP BY o.month)
SELECT per_month.month, orders, coalesce(units, 0) AS units, coalesce(item_value, 0.0) AS item_value,
       coalesce(freight, 0.0) AS freight
FROM per_month LEFT JOIN sold ON sold.month = per_month.month
