-- Completed GMV of the latest month against the month before, per seller, clamped to [-1, 5].
WITH r AS (SELECT max(order_date) AS ref, date_trunc('month', max(order_date)) AS m FROM tx),
agg AS (
  SELECT seller_id,
         sum(total_amount) FILTER (WHERE order_date >= r.m) AS cur,
         sum(total_amount) FILTER (WHERE order_date < r.m) AS prev
  FROM tx, r
  WHERE status = 'COMPLETED' AND seller_id IS NOT NULL
    AND order_date >= r.m - INTERVAL 1 MONTH AND order_date <= r.ref
  GROUP BY seller_id
)
SELECT seller_id,
       CAST(coalesce(cur, 0) AS DECIMAL(22,2)) AS gmv_current_month,
       CAST(coalesce(prev, 0) AS DECIMAL(22,2)) AS gmv_prev_month,
       least(greatest(CASE WHEN cur > 0 AND prev > 0 THEN CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) ELSE 0 END, -1), 5) AS growth_rate
FROM agg
