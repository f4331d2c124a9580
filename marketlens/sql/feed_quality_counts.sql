-- Raw, valid, dropped, duplicate and written rows per raw feed.
SELECT 'transactions' AS feed, r.n AS raw_rows, v.n AS valid_rows, r.n - v.n AS dropped_rows,
       v.n - w.n AS duplicate_rows, w.n AS written_rows
FROM (SELECT count(*) AS n FROM raw_transactions) r,
     (SELECT count(*) AS n FROM raw_transactions
      WHERE trim(transaction_id, ' ') <> '' AND TRY_CAST(total_amount AS DECIMAL(12,2)) > 0
        AND upper(trim(status, ' ')) IN ('COMPLETED', 'CANCELLED', 'PENDING', 'REFUNDED')) v,
     (SELECT count(*) AS n FROM tx) w
UNION ALL
SELECT 'shipments', r.n, v.n, r.n - v.n, v.n - w.n, w.n
FROM (SELECT count(*) AS n FROM raw_shipments) r,
     (SELECT count(*) AS n FROM raw_shipments
      WHERE trim(shipment_id, ' ') <> '' AND trim(transaction_id, ' ') <> ''
        AND TRY_CAST(shipping_cost AS DECIMAL(10,2)) > 0
        AND upper(trim(status, ' ')) IN ('PICKED_UP', 'IN_TRANSIT', 'DELIVERED', 'RETURNED')) v,
     (SELECT count(*) AS n FROM sh) w
UNION ALL
SELECT 'sellers', r.n, v.n, r.n - v.n, v.n - w.n, w.n
FROM (SELECT count(*) AS n FROM raw_sellers) r,
     (SELECT count(*) AS n FROM raw_sellers
      WHERE trim(seller_id, ' ') <> '' AND trim(seller_name, ' ') <> ''
        AND upper(trim(tier, ' ')) IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')
        AND TRY_CAST(rating AS DECIMAL(3,2)) BETWEEN 1 AND 5) v,
     (SELECT count(*) AS n FROM sellers) w
