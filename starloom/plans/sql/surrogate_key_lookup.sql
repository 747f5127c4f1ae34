-- uses: star_cte
SELECT c.customer_id, c.customer_unique_id, pc.id_customer
FROM c LEFT JOIN persons pc ON c.customer_unique_id IS NOT DISTINCT FROM pc.customer_unique_id
