-- Cleaned sellers: trimmed and typed raw rows that pass validation,
-- one per seller_id (latest join_date, then every column ascending).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY seller_id
      ORDER BY join_date DESC NULLS LAST, seller_name NULLS LAST, tier NULLS LAST, province NULLS LAST,
               total_products NULLS LAST, rating NULLS LAST, is_official NULLS LAST) AS rn
  FROM (
    SELECT
      trim(seller_id, ' ') AS seller_id,
      trim(seller_name, ' ') AS seller_name,
      upper(trim(tier, ' ')) AS tier,
      upper(trim(province, ' ')) AS province,
      CASE WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(join_date, '%Y-%m-%d') AS DATE) END AS join_date,
      CASE WHEN regexp_full_match(trim(total_products), '[+-]?[0-9]+') THEN TRY_CAST(trim(total_products) AS INTEGER) END AS total_products,
      TRY_CAST(rating AS DECIMAL(3,2)) AS rating,
      coalesce(lower(trim(is_official, ' ')) IN ('true', '1', 'yes'), false) AS is_official
    FROM raw_sellers
  ) typed
  WHERE seller_id IS NOT NULL AND seller_id <> ''
    AND seller_name IS NOT NULL AND seller_name <> ''
    AND tier IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')
    AND rating BETWEEN 1 AND 5
) ranked
WHERE rn = 1
