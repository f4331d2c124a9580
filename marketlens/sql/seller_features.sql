-- Per seller: 90-day completed GMV, all-time completion rate, rating and clamped growth.
WITH r AS (SELECT max(order_date) AS ref, CAST(date_trunc('month', max(order_date)) AS DATE) AS m FROM tx),
agg AS (
  SELECT seller_id,
         sum(total_amount) FILTER (WHERE status = 'COMPLETED' AND order_date >= r.ref - INTERVAL 90 DAY) AS gmv90,
         count(*) FILTER (WHERE status = 'COMPLETED') AS done,
         count(*) AS all_rows,
         sum(total_amount) FILTER (WHERE status = 'COMPLETED' AND order_date >= r.m AND order_date <= r.ref) AS cur,
         sum(total_amount) FILTER (WHERE status = 'COMPLETED' AND order_date >= r.m - INTERVAL 1 MONTH AND order_date < r.m) AS prev
  FROM tx, r GROUP BY seller_id
)
SELECT s.seller_id, s.seller_name, s.tier,
       coalesce(CAST(a.gmv90 AS DOUBLE), 0.0) AS total_gmv,
       CASE WHEN a.all_rows > 0 THEN CAST(a.done AS DOUBLE) / a.all_rows ELSE 0.0 END AS completion_rate,
       CAST(s.rating AS DOUBLE) AS rating,
       least(greatest(CASE WHEN a.cur > 0 AND a.prev > 0 THEN CAST(a.cur - a.prev AS DOUBLE) / CAST(a.prev AS DOUBLE) ELSE 0 END, -1), 5) AS growth_rate
FROM sellers s LEFT JOIN agg a ON s.seller_id = a.seller_id
WHERE (SELECT ref FROM r) IS NOT NULL
