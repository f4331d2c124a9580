-- Daily summary per (order_date, category, buyer_province, payment_method) over
-- transactions left-joined to their shipments.
SELECT t.order_date, t.category, t.province AS buyer_province, t.payment_method,
       count(DISTINCT t.transaction_id) AS order_count,
       count(DISTINCT t.buyer_id) AS unique_buyers,
       CAST(sum(t.total_amount) AS DECIMAL(22,2)) AS gmv,
       CAST(coalesce(sum(CASE WHEN t.status = 'COMPLETED' THEN t.total_amount END), 0) AS DECIMAL(22,2)) AS completed_gmv,
       CAST(sum(t.total_amount) AS DOUBLE) / count(*) AS aov,
       CASE WHEN sum(t.total_amount) <> 0 THEN
         ((CAST(coalesce(sum(CASE WHEN t.status = 'COMPLETED' THEN t.total_amount END), 0) * 100 AS HUGEINT) * 20000
           + CAST(sum(t.total_amount) * 100 AS HUGEINT)) // (CAST(sum(t.total_amount) * 100 AS HUGEINT) * 2)) / 100.0
       END AS completion_rate_pct,
       avg(CAST(s.actual_arrival - s.pickup_date AS DOUBLE)) AS avg_delivery_days,
       CAST(sum(s.shipping_cost) AS DECIMAL(20,2)) AS total_shipping_cost,
       max(t.created_at) AS last_updated
FROM tx t LEFT JOIN sh s ON t.transaction_id = s.transaction_id
GROUP BY t.order_date, t.category, t.province, t.payment_method
