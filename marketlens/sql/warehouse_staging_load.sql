-- Status and loaded rows per staging table: a table with a null in a required column fails and loads nothing.
SELECT 'transactions' AS table_name,
       CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL OR order_date IS NULL) > 0 THEN 'FAILED' ELSE 'FINISHED' END AS status,
       CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL OR order_date IS NULL) > 0 THEN 0 ELSE count(*) END AS rows_loaded
FROM tx
UNION ALL
SELECT 'shipments',
       CASE WHEN count(*) FILTER (WHERE shipment_id IS NULL) > 0 THEN 'FAILED' ELSE 'FINISHED' END,
       CASE WHEN count(*) FILTER (WHERE shipment_id IS NULL) > 0 THEN 0 ELSE count(*) END
FROM sh
UNION ALL
SELECT 'sellers',
       CASE WHEN count(*) FILTER (WHERE seller_id IS NULL) > 0 THEN 'FAILED' ELSE 'FINISHED' END,
       CASE WHEN count(*) FILTER (WHERE seller_id IS NULL) > 0 THEN 0 ELSE count(*) END
FROM sellers
