WITH placed AS (SELECT customer_unique_id AS person,
                       CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
                FROM shop_orders JOIN shop_customers USING (customer_id)),
firsts AS (SELECT person, min(month) AS cohort_month FROM placed GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS month_number,
       count(DISTINCT person) AS active, any_value(cohort_size) AS cohort_size,
       count(DISTINCT person) / any_value(cohort_size) AS retention
FROM placed JOIN firsts USING (person) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
