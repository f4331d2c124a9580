-- COMPLETED sales per buyer province: orders, buyers, GMV and mean value.
SELECT province,
       count(DISTINCT transaction_id) AS order_count,
       count(DISTINCT buyer_id) AS unique_buyers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS gmv,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS aov
FROM tx
WHERE status = 'COMPLETED'
GROUP BY province
