-- uses: star_cte
, placed AS (SELECT pc.id_customer, c.customer_zip_code_prefix AS zip, c.customer_city AS city,
                    c.customer_state AS state, o.order_purchase_timestamp AS bought, o.o_ord
             FROM o JOIN c ON c.customer_id = o.customer_id
             JOIN persons pc ON pc.customer_unique_id = c.customer_unique_id),
compared AS (SELECT *, lag(row(zip, city, state)) OVER (PARTITION BY id_customer ORDER BY bought, o_ord)
                       AS before FROM placed),
moves AS (SELECT * FROM compared WHERE before IS NULL OR before IS DISTINCT FROM row(zip, city, state))
SELECT id_customer, row_number() OVER person AS version,
       CAST(zip AS INT) AS customer_zip_code_prefix, city AS customer_city,
       state AS customer_state, bought AS valid_from, lead(bought) OVER person AS valid_to
FROM moves WINDOW person AS (PARTITION BY id_customer ORDER BY bought, o_ord)
