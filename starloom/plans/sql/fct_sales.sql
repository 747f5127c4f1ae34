-- uses: star_cte
SELECT id_sales, id_order, id_customer, orders_date_id, coalesce(payment_type_id, 0) AS payment_type_id,
       payment_value, coalesce(payment_installments, 0) AS payment_installments, price, freight_value,
       coalesce(id_product, 0) AS id_product, coalesce(review_score, 0) AS review_score
FROM fs WHERE has_pay AND has_item
