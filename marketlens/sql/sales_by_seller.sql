-- COMPLETED sales per seller, 2026-04-01 to 2026-06-30: the fifty with the highest GMV.
SELECT seller_id AS dimension,
       count(DISTINCT transaction_id) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS gmv,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS aov
FROM tx
WHERE status = 'COMPLETED' AND order_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'
GROUP BY seller_id
ORDER BY gmv DESC, dimension NULLS LAST
LIMIT 50
