-- uses: star_cte
SELECT orders_date_id, d AS order_purchase_date, day(d) AS order_purchase_day,
       month(d) AS order_purchase_month, year(d) AS order_purchase_year, order_purchase_timestamp,
       strftime(order_purchase_timestamp, '%H:%M:%S') AS order_purchase_time
FROM dates WHERE order_id IS NOT NULL
