-- Cleaned shipments: trimmed and typed raw rows that pass validation,
-- one per shipment_id (latest pickup_date, then every column ascending).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY shipment_id
      ORDER BY pickup_date DESC NULLS LAST, transaction_id NULLS LAST, courier NULLS LAST,
               origin_province NULLS LAST, dest_province NULLS LAST, weight_kg NULLS LAST,
               shipping_cost NULLS LAST, estimated_arrival NULLS LAST, actual_arrival NULLS LAST,
               status NULLS LAST) AS rn
  FROM (
    SELECT
      trim(shipment_id, ' ') AS shipment_id,
      trim(transaction_id, ' ') AS transaction_id,
      upper(trim(courier, ' ')) AS courier,
      upper(trim(origin_province, ' ')) AS origin_province,
      upper(trim(dest_province, ' ')) AS dest_province,
      TRY_CAST(weight_kg AS DECIMAL(6,2)) AS weight_kg,
      TRY_CAST(shipping_cost AS DECIMAL(10,2)) AS shipping_cost,
      CASE WHEN regexp_full_match(pickup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(pickup_date, '%Y-%m-%d') AS DATE) END AS pickup_date,
      CASE WHEN regexp_full_match(estimated_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(estimated_arrival, '%Y-%m-%d') AS DATE) END AS estimated_arrival,
      CASE WHEN regexp_full_match(actual_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(actual_arrival, '%Y-%m-%d') AS DATE) END AS actual_arrival,
      upper(trim(status, ' ')) AS status
    FROM raw_shipments
  ) typed
  WHERE shipment_id IS NOT NULL AND shipment_id <> ''
    AND transaction_id IS NOT NULL AND transaction_id <> ''
    AND shipping_cost > 0
    AND status IN ('PICKED_UP', 'IN_TRANSIT', 'DELIVERED', 'RETURNED')
) ranked
WHERE rn = 1
