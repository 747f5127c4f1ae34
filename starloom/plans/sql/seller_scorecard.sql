WITH units AS (SELECT i.*, o.order_delivered_carrier_date AS handed
               FROM (SELECT DISTINCT * FROM shop_order_items) i JOIN shop_orders o USING (order_id)),
scores AS (SELECT seller_id, avg(review_score) AS mean_score
           FROM (SELECT DISTINCT seller_id, order_id FROM units)
           JOIN (SELECT DISTINCT * FROM shop_order_reviews) USING (order_id) GROUP BY seller_id)
SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS units, sum(price) AS revenue,
       avg(CASE WHEN handed > shipping_limit_date THEN 1.0 WHEN handed IS NOT NULL THEN 0.0 END)
           AS late_share,
       any_value(mean_score) AS mean_score
FROM units LEFT JOIN scores USING (seller_id) GROUP BY seller_id
