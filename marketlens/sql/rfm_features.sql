-- Per buyer with a completed dated order: recency, 90-day frequency and spend.
WITH c AS (SELECT * FROM tx WHERE status = 'COMPLETED'),
     r AS (SELECT max(order_date) AS ref FROM c)
SELECT buyer_id AS user_id,
       CAST(date_diff('day', max(order_date), any_value(r.ref)) AS BIGINT) AS recency_days,
       count(*) FILTER (WHERE order_date >= r.ref - INTERVAL 90 DAY) AS frequency,
       CAST(coalesce(sum(total_amount) FILTER (WHERE order_date >= r.ref - INTERVAL 90 DAY), 0) AS DOUBLE) AS monetary
FROM c, r
WHERE buyer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY buyer_id
