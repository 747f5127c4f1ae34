WITH c AS (SELECT *, row_number() OVER () AS c_ord FROM shop_customers),
g AS (SELECT customer_unique_id, count(*) AS records,
             count(DISTINCT (customer_zip_code_prefix, customer_city, customer_state)) AS addresses,
             min(c_ord) AS first_ord
      FROM c GROUP BY customer_unique_id)
SELECT g.customer_unique_id, g.records, g.addresses, c.customer_zip_code_prefix AS kept_zip,
       c.customer_city AS kept_city, c.customer_state AS kept_state
FROM g JOIN c ON c.c_ord = g.first_ord WHERE g.addresses >= 2
