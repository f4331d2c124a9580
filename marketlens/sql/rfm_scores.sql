-- Standardised recency, frequency and monetary per buyer and the combined RFM score.
WITH c AS (SELECT * FROM tx WHERE status = 'COMPLETED'),
     r AS (SELECT max(order_date) AS ref FROM c),
     f AS (
       SELECT buyer_id AS user_id,
              CAST(date_diff('day', max(order_date), any_value(r.ref)) AS DOUBLE) AS recency_days,
              CAST(count(*) FILTER (WHERE order_date >= r.ref - INTERVAL 90 DAY) AS DOUBLE) AS frequency,
              CAST(coalesce(sum(total_amount) FILTER (WHERE order_date >= r.ref - INTERVAL 90 DAY), 0) AS DOUBLE) AS monetary
       FROM c, r WHERE buyer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY buyer_id),
     st AS (
       SELECT avg(recency_days) AS mr, coalesce(nullif(stddev_samp(recency_days), 0), 1) AS sr,
              avg(frequency) AS mf, coalesce(nullif(stddev_samp(frequency), 0), 1) AS sf,
              avg(monetary) AS mm, coalesce(nullif(stddev_samp(monetary), 0), 1) AS sm
       FROM f)
SELECT user_id,
       (recency_days - mr) / sr AS r_scaled,
       (frequency - mf) / sf AS f_scaled,
       (monetary - mm) / sm AS m_scaled,
       -((recency_days - mr) / sr) + (frequency - mf) / sf + (monetary - mm) / sm AS rfm_score
FROM f, st
