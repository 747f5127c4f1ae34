-- uses: star_cte
SELECT 'sales' AS family, count(*) AS rows, count(DISTINCT id_sales) AS distinct_keys,
       min(id_sales) AS min_key, max(id_sales) AS max_key,
       count(*) = count(DISTINCT id_sales) AND max(id_sales) = count(*) AND min(id_sales) = 1 AS holds
FROM fs
UNION ALL
SELECT 'dates', count(*), count(DISTINCT orders_date_id), min(orders_date_id), max(orders_date_id),
       count(*) = count(DISTINCT orders_date_id) AND max(orders_date_id) = count(*) AND min(orders_date_id) = 1
FROM dates
