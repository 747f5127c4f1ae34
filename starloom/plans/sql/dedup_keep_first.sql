WITH c AS (SELECT *, row_number() OVER () AS c_ord FROM shop_customers),
firsts AS (SELECT customer_unique_id, min(c_ord) AS first_ord FROM c GROUP BY customer_unique_id)
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
       c.customer_state
FROM firsts f JOIN c ON c.c_ord = f.first_ord
