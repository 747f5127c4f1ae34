-- uses: star_cte
SELECT dp.id_product, dp.product_id, i.order_id, i.price, i.freight_value
FROM dp LEFT JOIN i ON i.product_id = dp.product_id
