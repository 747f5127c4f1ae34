-- uses: star_cte
SELECT id_product, product_category_name,
       CAST(trunc(coalesce(CASE WHEN isnan(product_weight_g) THEN NULL ELSE product_weight_g END, 0)) AS INTEGER) AS product_weight_g,
       CAST(trunc(coalesce(CASE WHEN isnan(product_length_cm) THEN NULL ELSE product_length_cm END, 0)) AS INTEGER) AS product_length_cm,
       CAST(trunc(coalesce(CASE WHEN isnan(product_height_cm) THEN NULL ELSE product_height_cm END, 0)) AS INTEGER) AS product_height_cm,
       CAST(trunc(coalesce(CASE WHEN isnan(product_width_cm) THEN NULL ELSE product_width_cm END, 0)) AS INTEGER) AS product_width_cm
FROM dp
