-- COMPLETED sales per buyer province and its share of all-status GMV.
SELECT province,
       count(DISTINCT transaction_id) AS total_orders,
       count(DISTINCT buyer_id) AS unique_buyers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_gmv,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value,
       ((CAST(sum(total_amount) * 100 AS HUGEINT) * 20000 + (SELECT CAST(sum(total_amount) * 100 AS HUGEINT) FROM tx))
         // ((SELECT CAST(sum(total_amount) * 100 AS HUGEINT) FROM tx) * 2)) / 100.0 AS gmv_percentage
FROM tx
WHERE status = 'COMPLETED'
GROUP BY province
ORDER BY total_gmv DESC, province
