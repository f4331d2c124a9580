-- Each seller's listings with the completed sales of their days.
WITH valid AS (
  SELECT trim(seller_id, ' ') AS seller_id, trim(seller_name, ' ') AS seller_name, upper(trim(tier, ' ')) AS tier,
         upper(trim(province, ' ')) AS province, CAST(try_strptime(join_date, '%Y-%m-%d') AS DATE) AS valid_from,
         CASE WHEN regexp_full_match(trim(total_products), '[+-]?[0-9]+') THEN TRY_CAST(trim(total_products) AS INTEGER) END AS total_products,
         TRY_CAST(rating AS DECIMAL(3,2)) AS rating, coalesce(lower(trim(is_official, ' ')) IN ('true', '1', 'yes'), false) AS is_official
  FROM raw_sellers WHERE regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), listed AS (
  SELECT seller_id, valid_from, tier FROM valid
  WHERE seller_id <> '' AND seller_name <> '' AND tier IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM') AND rating BETWEEN 1 AND 5 AND valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seller_id, valid_from ORDER BY seller_name, tier, province NULLS LAST, total_products NULLS LAST, rating, is_official) = 1
), history AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY seller_id ORDER BY valid_from) - 1 AS valid_to FROM listed
)
SELECT h.seller_id, valid_from, valid_to, h.tier, count(t.transaction_id) AS orders, coalesce(sum(t.total_amount), 0) AS revenue
FROM history h LEFT JOIN tx t ON t.seller_id = h.seller_id AND t.status = 'COMPLETED'
  AND t.order_date >= valid_from AND t.order_date <= coalesce(valid_to, DATE '9999-12-31')
GROUP BY ALL
