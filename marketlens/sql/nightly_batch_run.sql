-- Rows of every table the nightly batch writes.
SELECT 'transactions' AS table_name, count(*) AS row_count FROM tx
UNION ALL SELECT 'shipments', count(*) FROM sh
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'daily_summary', count(*) FROM (
  SELECT DISTINCT order_date, category, province, payment_method FROM tx)
UNION ALL SELECT 'seller_scores',
  CASE WHEN (SELECT max(order_date) FROM tx) IS NULL THEN 0 ELSE (SELECT count(*) FROM sellers) END
UNION ALL SELECT 'user_segments', count(DISTINCT buyer_id)
  FROM tx WHERE status = 'COMPLETED' AND buyer_id IS NOT NULL AND order_date IS NOT NULL
