-- Orders, sellers, buyers, GMV, order-value mean/min/max and completion per category.
SELECT category,
       count(DISTINCT transaction_id) AS total_orders,
       count(DISTINCT seller_id) AS unique_sellers,
       count(DISTINCT buyer_id) AS unique_buyers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_gmv,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value,
       min(total_amount) AS min_order_value,
       max(total_amount) AS max_order_value,
       CASE WHEN sum(total_amount) <> 0 THEN
         ((CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN total_amount END), 0) * 100 AS HUGEINT) * 20000
           + CAST(sum(total_amount) * 100 AS HUGEINT)) // (CAST(sum(total_amount) * 100 AS HUGEINT) * 2)) / 100.0
       END AS completion_rate_pct
FROM tx
GROUP BY category
ORDER BY total_gmv DESC, category
