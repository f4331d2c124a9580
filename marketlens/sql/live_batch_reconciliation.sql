-- Hourly totals of the live store beside those of all cleaned transactions, over the live hours.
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
), live AS (
  SELECT split_part(pk, '#', 2) AS metric_date, split_part(pk, '#', 3) AS metric_hour,
         CAST(coalesce(max(value) FILTER (WHERE sk = 'GMV'), 0) AS DECIMAL(18,2)) AS gmv,
         CAST(coalesce(max(value) FILTER (WHERE sk = 'ORDER_COUNT'), 0) AS DECIMAL(18,2)) AS order_count,
         CAST(coalesce(max(value) FILTER (WHERE sk = 'ACTIVE_USERS'), 0) AS DECIMAL(18,2)) AS active_users
  FROM store GROUP BY pk
), batch AS (
  SELECT strftime(created_at, '%Y-%m-%d') AS metric_date, strftime(created_at, '%H') AS metric_hour, sum(total_amount) AS gmv, count(*) AS orders
  FROM tx WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT metric_date, metric_hour, coalesce(l.gmv, 0) AS live_gmv, coalesce(b.gmv, 0) AS batch_gmv, coalesce(l.gmv, 0) - coalesce(b.gmv, 0) AS gmv_difference,
       coalesce(l.order_count, 0) AS live_orders, coalesce(b.orders, 0) AS batch_orders, coalesce(l.order_count, 0) - coalesce(b.orders, 0) AS order_difference
FROM live l FULL JOIN batch b USING (metric_date, metric_hour)
WHERE metric_date || metric_hour BETWEEN (SELECT min(metric_date || metric_hour) FROM live) AND (SELECT max(metric_date || metric_hour) FROM live)
