-- Cleaned shipments whose transaction_id matches no cleaned transaction.
SELECT shipment_id, transaction_id, status
FROM sh
WHERE NOT EXISTS (SELECT 1 FROM tx WHERE tx.transaction_id = sh.transaction_id)
