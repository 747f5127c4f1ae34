WITH per_person AS (SELECT c.customer_unique_id, count(*) AS n
                    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
                    GROUP BY c.customer_unique_id)
SELECT count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n >= 2)) / count(*) END AS repeat_share
FROM per_person
