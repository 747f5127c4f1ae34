-- uses: star_cte
SELECT payment_type_id, payment_type FROM pt
