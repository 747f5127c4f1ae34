WITH r AS (SELECT DISTINCT * FROM shop_order_reviews)
SELECT c.customer_state, count(*) AS reviews, avg(r.review_score) AS mean_score,
       avg(CASE WHEN r.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM r JOIN shop_orders o ON r.order_id = o.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state
