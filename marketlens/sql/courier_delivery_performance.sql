-- Delivery performance per courier and destination province.
SELECT courier, dest_province,
       count(*) AS shipments,
       count(*) FILTER (WHERE status = 'DELIVERED') AS delivered,
       count(*) FILTER (WHERE status = 'RETURNED') AS returned,
       avg(CAST(actual_arrival - pickup_date AS DOUBLE)) AS avg_delivery_days,
       count(*) FILTER (WHERE actual_arrival > estimated_arrival) AS late_shipments,
       CAST(sum(shipping_cost) AS DECIMAL(20,2)) AS total_shipping_cost
FROM sh
GROUP BY courier, dest_province
