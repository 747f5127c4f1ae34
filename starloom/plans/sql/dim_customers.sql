-- uses: star_cte
SELECT id_customer, CAST(customer_zip_code_prefix AS INTEGER) AS customer_zip_code_prefix,
       customer_city, customer_state
FROM persons
