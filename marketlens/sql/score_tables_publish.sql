-- Rows of the published score tables: one per seller, one per buyer with a completed dated order.
SELECT 'seller_scores' AS tbl,
       CASE WHEN (SELECT max(order_date) FROM tx) IS NULL THEN 0 ELSE (SELECT count(*) FROM sellers) END AS cnt
UNION ALL
SELECT 'user_segments', count(DISTINCT buyer_id)
FROM tx WHERE status = 'COMPLETED' AND buyer_id IS NOT NULL AND order_date IS NOT NULL
