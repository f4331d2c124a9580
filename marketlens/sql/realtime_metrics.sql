-- GMV, order count and activity of hour 10 on 2026-06-24 in the live store (earlier items plus the
-- stream's totals), truncated to whole numbers, 0 when absent.
WITH totals AS (
  SELECT 'METRIC#' || event_date || '#' || event_hour AS pk,
         sum(amount) FILTER (WHERE event_type = 'PURCHASE') AS gmv,
         count(*) FILTER (WHERE event_type = 'PURCHASE') AS orders,
         count(*) AS events
  FROM stream WHERE reason IS NULL GROUP BY 1
), store AS (
  SELECT pk, sk, sum(value) AS value FROM (
    SELECT DISTINCT pk, sk, value FROM metric_items
    UNION ALL SELECT pk, 'GMV', gmv FROM totals WHERE orders > 0
    UNION ALL SELECT pk, 'ORDER_COUNT', orders FROM totals WHERE orders > 0
    UNION ALL SELECT pk, 'ACTIVE_USERS', events FROM totals
  ) GROUP BY pk, sk
)
SELECT '2026-06-24' AS date, '10' AS hour,
       coalesce(CAST(trunc(max(value) FILTER (WHERE sk = 'GMV')) AS BIGINT), 0) AS gmv,
       coalesce(CAST(trunc(max(value) FILTER (WHERE sk = 'ORDER_COUNT')) AS BIGINT), 0) AS order_count,
       coalesce(CAST(trunc(max(value) FILTER (WHERE sk = 'ACTIVE_USERS')) AS BIGINT), 0) AS active_users
FROM store WHERE pk = 'METRIC#2026-06-24#10'
