-- The twenty highest-spending LOYAL buyers, ties by user_id.
WITH c AS (SELECT * FROM tx WHERE status = 'COMPLETED'),
     r AS (SELECT max(order_date) AS ref FROM c),
     f AS (
       SELECT buyer_id AS user_id,
              date_diff('day', max(order_date), any_value(r.ref)) AS recency_days,
              count(*) FILTER (WHERE order_date >= r.ref - INTERVAL 90 DAY) AS frequency,
              CAST(coalesce(sum(total_amount) FILTER (WHERE order_date >= r.ref - INTERVAL 90 DAY), 0) AS DOUBLE) AS monetary
       FROM c, r WHERE buyer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY buyer_id),
     st AS (
       SELECT avg(recency_days) AS mr, coalesce(nullif(stddev_samp(recency_days), 0), 1) AS sr,
              avg(frequency) AS mf, coalesce(nullif(stddev_samp(frequency), 0), 1) AS sf,
              avg(monetary) AS mm, coalesce(nullif(stddev_samp(monetary), 0), 1) AS sm
       FROM f),
     scored AS (
       SELECT f.*, -((recency_days - mr) / sr) + (frequency - mf) / sf + (monetary - mm) / sm AS rfm_score FROM f, st),
     b AS (SELECT *, ntile(4) OVER (ORDER BY rfm_score DESC, user_id) - 1 AS cluster_id FROM scored)
SELECT * FROM (SELECT user_id, CAST(recency_days AS BIGINT) AS recency_days, CAST(frequency AS BIGINT) AS frequency,
       round(monetary, 2) AS monetary, CAST(cluster_id AS BIGINT) AS cluster_id,
       ['CHAMPION', 'LOYAL', 'AT_RISK', 'DORMANT'][cluster_id + 1] AS segment_label
FROM b) AS seg
WHERE segment_label = 'LOYAL'
ORDER BY monetary DESC, user_id
LIMIT 20
