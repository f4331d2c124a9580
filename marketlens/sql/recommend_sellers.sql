-- The twenty best sellers by composite score, ties by seller_id.
WITH r AS (SELECT max(order_date) AS ref, CAST(date_trunc('month', max(order_date)) AS DATE) AS m FROM tx),
agg AS (
  SELECT seller_id,
         sum(total_amount) FILTER (WHERE status = 'COMPLETED' AND order_date >= r.ref - INTERVAL 90 DAY) AS gmv90,
         count(*) FILTER (WHERE status = 'COMPLETED') AS done,
         count(*) AS all_rows,
         sum(total_amount) FILTER (WHERE status = 'COMPLETED' AND order_date >= r.m AND order_date <= r.ref) AS cur,
         sum(total_amount) FILTER (WHERE status = 'COMPLETED' AND order_date >= r.m - INTERVAL 1 MONTH AND order_date < r.m) AS prev
  FROM tx, r GROUP BY seller_id
),
feats AS (
SELECT s.seller_id, s.seller_name, s.tier,
       coalesce(CAST(a.gmv90 AS DOUBLE), 0.0) AS total_gmv,
       CASE WHEN a.all_rows > 0 THEN CAST(a.done AS DOUBLE) / a.all_rows ELSE 0.0 END AS completion_rate,
       CAST(s.rating AS DOUBLE) AS rating,
       least(greatest(CASE WHEN a.cur > 0 AND a.prev > 0 THEN CAST(a.cur - a.prev AS DOUBLE) / CAST(a.prev AS DOUBLE) ELSE 0 END, -1), 5) AS growth_rate
FROM sellers s LEFT JOIN agg a ON s.seller_id = a.seller_id
WHERE (SELECT ref FROM r) IS NOT NULL
),
st AS (
  SELECT min(total_gmv) AS g0, max(total_gmv) AS g1, min(completion_rate) AS c0, max(completion_rate) AS c1,
         min(rating) AS r0, max(rating) AS r1, min(growth_rate) AS w0, max(growth_rate) AS w1 FROM feats
),
scaled AS (
  SELECT f.seller_id, f.seller_name, f.tier,
         (total_gmv - g0) / CASE WHEN g1 - g0 = 0 THEN 1 ELSE g1 - g0 END AS gmv_score,
         (completion_rate - c0) / CASE WHEN c1 - c0 = 0 THEN 1 ELSE c1 - c0 END AS completion_score,
         (rating - r0) / CASE WHEN r1 - r0 = 0 THEN 1 ELSE r1 - r0 END AS rating_score,
         (growth_rate - w0) / CASE WHEN w1 - w0 = 0 THEN 1 ELSE w1 - w0 END AS growth_score
  FROM feats f, st
),
composite AS (
  SELECT *, 0.4 * gmv_score + 0.3 * completion_score + 0.2 * rating_score + 0.1 * growth_score AS c FROM scaled
)
SELECT seller_id, seller_name, tier, round(c, 4) AS composite_score, round(gmv_score, 4) AS gmv_score,
       round(completion_score, 4) AS completion_score, round(rating_score, 4) AS rating_score,
       round(growth_score, 4) AS growth_score,
       CASE WHEN c >= 0.75 THEN 'TOP' WHEN c >= 0.5 THEN 'GROWING' WHEN c >= 0.25 THEN 'STABLE' ELSE 'AT_RISK' END AS segment_label
FROM composite
ORDER BY composite_score DESC, seller_id
LIMIT 20
