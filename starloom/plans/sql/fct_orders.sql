-- uses: star_cte
, units AS (SELECT order_id, count(*) AS units, sum(CAST(price AS DECIMAL(18,2))) AS item_value,
                   sum(CAST(freight_value AS DECIMAL(18,2))) AS freight
            FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY order_id),
paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid
         FROM (SELECT DISTINCT * FROM shop_order_payments) GROUP BY order_id),
scores AS (SELECT order_id, count(*) AS reviews, avg(review_score) AS mean_score
           FROM (SELECT DISTINCT * FROM shop_order_reviews) GROUP BY order_id)
SELECT id_order, id_customer, orders_date_id, coalesce(units, 0) AS units,
       coalesce(item_value, 0) AS item_value, coalesce(freight, 0) AS freight,
       coalesce(paid, 0) AS paid,
       coalesce(paid, 0) - coalesce(item_value, 0) - coalesce(freight, 0) AS balance,
       coalesce(reviews, 0) AS reviews, mean_score
FROM ok LEFT JOIN units USING (order_id) LEFT JOIN paid USING (order_id)
LEFT JOIN scores USING (order_id)
