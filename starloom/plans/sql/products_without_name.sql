-- uses: star_cte
SELECT id_product, product_category_name, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm
FROM np
