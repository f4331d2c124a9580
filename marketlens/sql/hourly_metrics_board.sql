-- Every hour of the live store (earlier items plus the stream's totals) with its three metrics side by side.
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
SELECT split_part(pk, '#', 2) AS metric_date, split_part(pk, '#', 3) AS metric_hour,
       CAST(coalesce(max(value) FILTER (WHERE sk = 'GMV'), 0) AS DECIMAL(18,2)) AS gmv,
       CAST(coalesce(max(value) FILTER (WHERE sk = 'ORDER_COUNT'), 0) AS DECIMAL(18,2)) AS order_count,
       CAST(coalesce(max(value) FILTER (WHERE sk = 'ACTIVE_USERS'), 0) AS DECIMAL(18,2)) AS active_users
FROM store GROUP BY pk
