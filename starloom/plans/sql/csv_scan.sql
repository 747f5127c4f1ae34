SELECT review_id, order_id, review_score,
       CASE WHEN review_comment_title IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE review_comment_title END AS review_comment_title,
       CASE WHEN review_comment_message IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE review_comment_message END AS review_comment_message,
       review_creation_date, review_answer_timestamp
FROM shop_order_reviews
