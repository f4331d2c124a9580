-- The ten sellers with the highest completed revenue, ties by seller_id.
SELECT t.seller_id, s.seller_name, s.tier, s.province AS seller_province,
       count(DISTINCT t.transaction_id) AS total_transactions,
       CAST(sum(t.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(t.total_amount) AS DOUBLE) / count(*) AS avg_transaction_value,
       count(DISTINCT t.buyer_id) AS unique_customers,
       s.rating AS seller_rating
FROM tx t JOIN sellers s ON t.seller_id = s.seller_id
WHERE t.status = 'COMPLETED'
GROUP BY t.seller_id, s.seller_name, s.tier, s.province, s.rating
ORDER BY total_revenue DESC, t.seller_id
LIMIT 10
