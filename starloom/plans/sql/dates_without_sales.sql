-- uses: star_cte
SELECT orders_date_id, d AS order_purchase_date, day(d) AS order_purchase_day,
       month(d) AS order_purchase_month, year(d) AS order_purchase_year
FROM dates WHERE order_id IS NULL
