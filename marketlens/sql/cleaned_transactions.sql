-- Cleaned transactions: trimmed and typed raw rows that pass validation,
-- one per transaction_id (latest created_at, then every column ascending).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY created_at DESC NULLS LAST, order_date NULLS LAST, seller_id NULLS LAST, buyer_id NULLS LAST,
               product_id NULLS LAST, category NULLS LAST, province NULLS LAST, quantity NULLS LAST,
               unit_price NULLS LAST, total_amount NULLS LAST, payment_method NULLS LAST, status NULLS LAST) AS rn
  FROM (
    SELECT
      trim(transaction_id, ' ') AS transaction_id,
      CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
      trim(seller_id, ' ') AS seller_id,
      trim(buyer_id, ' ') AS buyer_id,
      trim(product_id, ' ') AS product_id,
      upper(trim(category, ' ')) AS category,
      upper(trim(province, ' ')) AS province,
      CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
      TRY_CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
      TRY_CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
      upper(trim(payment_method, ' ')) AS payment_method,
      upper(trim(status, ' ')) AS status,
      CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
           THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_at
    FROM raw_transactions
  ) typed
  WHERE transaction_id IS NOT NULL AND transaction_id <> ''
    AND total_amount > 0
    AND status IN ('COMPLETED', 'CANCELLED', 'PENDING', 'REFUNDED')
) ranked
WHERE rn = 1
