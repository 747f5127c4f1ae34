-- uses: star_cte
SELECT o_ord AS id_order, order_status FROM o
