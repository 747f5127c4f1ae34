WITH numbered AS (SELECT *, row_number() OVER () AS pos FROM shop_products),
loaded AS (SELECT product_id, pos, row_number() OVER (ORDER BY pos) AS id_product FROM numbered
           WHERE pos % 5 <> 0 AND pos % 7 <> 0 AND product_category_name IS NOT NULL),
added AS (SELECT n.product_id, (SELECT coalesce(max(id_product), 0) FROM loaded) + row_number() OVER (ORDER BY n.pos) AS id_product
          FROM numbered n WHERE (pos % 3 = 0 OR pos % 5 = 0 OR pos % 7 = 0) AND product_category_name IS NOT NULL
                AND NOT EXISTS (FROM loaded l WHERE l.product_id = n.product_id))
SELECT k.id_product, n.product_category_name,
       trunc(coalesce(product_weight_g, 0))::int AS product_weight_g, trunc(coalesce(product_length_cm, 0))::int AS product_length_cm,
       trunc(coalesce(product_height_cm, 0))::int AS product_height_cm, trunc(coalesce(product_width_cm, 0))::int AS product_width_cm
FROM (FROM loaded SELECT product_id, id_product UNION ALL FROM added SELECT product_id, id_product) k JOIN numbered n USING (product_id)
