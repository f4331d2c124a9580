-- Every raw row that cleaning rejects, with its trimmed id and the first rule it fails.
SELECT 'transactions' AS feed, trim(transaction_id, ' ') AS record_id,
       CASE WHEN transaction_id IS NULL OR trim(transaction_id, ' ') = '' THEN 'missing_id'
            WHEN TRY_CAST(total_amount AS DECIMAL(12,2)) IS NULL OR TRY_CAST(total_amount AS DECIMAL(12,2)) <= 0 THEN 'bad_amount'
            ELSE 'bad_status' END AS reason
FROM raw_transactions
WHERE NOT (coalesce(trim(transaction_id, ' ') <> '', false)
           AND coalesce(TRY_CAST(total_amount AS DECIMAL(12,2)) > 0, false)
           AND coalesce(upper(trim(status, ' ')) IN ('COMPLETED', 'CANCELLED', 'PENDING', 'REFUNDED'), false))
UNION ALL
SELECT 'shipments', trim(shipment_id, ' '),
       CASE WHEN coalesce(trim(shipment_id, ' '), '') = '' OR coalesce(trim(transaction_id, ' '), '') = '' THEN 'missing_id'
            WHEN TRY_CAST(shipping_cost AS DECIMAL(10,2)) IS NULL OR TRY_CAST(shipping_cost AS DECIMAL(10,2)) <= 0 THEN 'bad_cost'
            ELSE 'bad_status' END
FROM raw_shipments
WHERE NOT (coalesce(trim(shipment_id, ' ') <> '', false) AND coalesce(trim(transaction_id, ' ') <> '', false)
           AND coalesce(TRY_CAST(shipping_cost AS DECIMAL(10,2)) > 0, false)
           AND coalesce(upper(trim(status, ' ')) IN ('PICKED_UP', 'IN_TRANSIT', 'DELIVERED', 'RETURNED'), false))
UNION ALL
SELECT 'sellers', trim(seller_id, ' '),
       CASE WHEN coalesce(trim(seller_id, ' '), '') = '' THEN 'missing_id'
            WHEN coalesce(trim(seller_name, ' '), '') = '' THEN 'missing_name'
            WHEN NOT coalesce(upper(trim(tier, ' ')) IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM'), false) THEN 'bad_tier'
            ELSE 'bad_rating' END
FROM raw_sellers
WHERE NOT (coalesce(trim(seller_id, ' ') <> '', false) AND coalesce(trim(seller_name, ' ') <> '', false)
           AND coalesce(upper(trim(tier, ' ')) IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM'), false)
           AND coalesce(TRY_CAST(rating AS DECIMAL(3,2)) BETWEEN 1 AND 5, false))
