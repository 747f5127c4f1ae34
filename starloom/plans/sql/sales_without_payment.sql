-- uses: star_cte
SELECT id_sales, id_order, id_customer, orders_date_id, payment_type_id, payment_value,
       payment_installments, price, freight_value, id_product, review_score
FROM fs WHERE NOT has_pay
