WITH cal AS (
  SELECT CAST(unnest(generate_series(make_date(min(year(order_purchase_timestamp)), 1, 1),
                                     make_date(max(year(order_purchase_timestamp)), 12, 31),
                                     INTERVAL 1 DAY)) AS DATE) AS calendar_date
  FROM shop_orders)
SELECT calendar_date, day(calendar_date) AS calendar_day, month(calendar_date) AS calendar_month,
       year(calendar_date) AS calendar_year
FROM cal
