-- Published category view: orders, buyers, GMV, mean value, sellers and completion.
SELECT category,
       count(DISTINCT transaction_id) AS order_count,
       count(DISTINCT buyer_id) AS unique_buyers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS gmv,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS aov,
       count(DISTINCT seller_id) AS seller_count,
       CASE WHEN sum(total_amount) <> 0 THEN
         ((CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN total_amount END), 0) * 100 AS HUGEINT) * 20000
           + CAST(sum(total_amount) * 100 AS HUGEINT)) // (CAST(sum(total_amount) * 100 AS HUGEINT) * 2)) / 100.0
       END AS completion_rate_pct
FROM tx
GROUP BY category
