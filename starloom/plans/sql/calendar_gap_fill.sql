-- uses: star_cte
SELECT d AS order_purchase_date, order_id FROM slots
