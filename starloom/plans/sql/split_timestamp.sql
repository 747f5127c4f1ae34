SELECT review_id, order_id, CAST(review_answer_timestamp AS DATE) AS answer_date,
       strftime(review_answer_timestamp, '%H:%M:%S') AS answer_time,
       day(review_answer_timestamp) AS answer_day, month(review_answer_timestamp) AS answer_month,
       year(review_answer_timestamp) AS answer_year
FROM shop_order_reviews
