-- Buyers of each first month, followed over later months.
WITH orders AS (
  SELECT buyer_id, total_amount, CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(date_trunc('month', min(order_date) OVER (PARTITION BY buyer_id)) AS DATE) AS cohort_month
  FROM tx WHERE status = 'COMPLETED' AND order_date IS NOT NULL AND buyer_id IS NOT NULL
), sizes AS (
  SELECT cohort_month, count(DISTINCT buyer_id) AS cohort_size FROM orders GROUP BY 1
), cells AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
         count(DISTINCT buyer_id) AS active_buyers, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS gmv
  FROM orders GROUP BY 1, 2
)
SELECT cohort_month, months_since, cohort_size, active_buyers, orders, gmv,
       ((active_buyers * 20000 + cohort_size) // (cohort_size * 2)) / 100.0 AS retention_pct
FROM cells JOIN sizes USING (cohort_month)
