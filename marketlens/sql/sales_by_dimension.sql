-- Daily summary rolled up by buyer province, 2026-01-01 to 2026-06-30: top fifty by GMV.
WITH summary AS (
  SELECT t.order_date, t.category, t.province AS buyer_province, t.payment_method,
         count(DISTINCT t.transaction_id) AS order_count,
         sum(t.total_amount) AS gmv,
         CAST(sum(t.total_amount) AS DOUBLE) / count(*) AS aov
  FROM tx t LEFT JOIN sh s ON t.transaction_id = s.transaction_id
  GROUP BY t.order_date, t.category, t.province, t.payment_method
)
SELECT buyer_province AS dimension,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(sum(gmv) AS DECIMAL(32,2)) AS gmv,
       avg(aov) AS aov
FROM summary
WHERE order_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
GROUP BY buyer_province
ORDER BY gmv DESC, dimension NULLS LAST
LIMIT 50
