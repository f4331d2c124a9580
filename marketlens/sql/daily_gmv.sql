-- Sales per (order_date, category), 2026-01-01 to 2026-06-30 inclusive, all statuses.
SELECT order_date, category,
       count(DISTINCT transaction_id) AS total_orders,
       count(DISTINCT buyer_id) AS unique_buyers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS gmv_idr,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value,
       CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN total_amount END), 0) AS DECIMAL(22,2)) AS completed_gmv,
       CASE WHEN sum(total_amount) <> 0 THEN
         ((CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN total_amount END), 0) * 100 AS HUGEINT) * 20000
           + CAST(sum(total_amount) * 100 AS HUGEINT)) // (CAST(sum(total_amount) * 100 AS HUGEINT) * 2)) / 100.0
       END AS completion_rate_pct
FROM tx
WHERE order_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
GROUP BY order_date, category
ORDER BY order_date, gmv_idr DESC, category
