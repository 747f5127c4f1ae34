WITH spans AS (SELECT DISTINCT seller_id, order_id, order_purchase_timestamp AS a,
                      coalesce(order_delivered_customer_date, order_estimated_delivery_date) AS b
               FROM shop_order_items JOIN shop_orders USING (order_id)),
open_spans AS (SELECT * FROM spans WHERE b > a),
moments AS (SELECT seller_id, a AS moment FROM open_spans UNION SELECT seller_id, b FROM open_spans),
levels AS (SELECT m.seller_id, m.moment, count(s.a) AS n
           FROM moments m LEFT JOIN open_spans s ON s.seller_id = m.seller_id AND s.a <= m.moment AND m.moment < s.b
           GROUP BY ALL),
peaks AS (SELECT seller_id, max(n) AS peak_orders, arg_max(moment, (n, -epoch_us(moment))) AS peak_start
          FROM levels GROUP BY seller_id)
SELECT seller_id, peak_orders, peak_start, min(moment) AS peak_end
FROM peaks JOIN levels USING (seller_id) WHERE moment > peak_start AND n < peak_orders GROUP BY ALL
