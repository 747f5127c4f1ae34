-- uses: star_cte
SELECT id_sales, order_id, customer_id, customer_unique_id, id_order, id_customer, orders_date_id,
       payment_type_id, payment_value, payment_installments, product_id, price, freight_value,
       id_product, review_score
FROM fs
