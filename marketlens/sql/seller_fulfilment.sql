-- Completed orders per seller by what became of their parcels.
WITH parcels AS (
  SELECT transaction_id, bool_and(status = 'DELIVERED') AS delivered, bool_or(status = 'RETURNED') AS returned, max(actual_arrival) AS arrived
  FROM sh GROUP BY 1
)
SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE p.transaction_id IS NULL) AS unshipped_orders,
       count(*) FILTER (WHERE delivered) AS delivered_orders, count(*) FILTER (WHERE returned) AS returned_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE NOT coalesce(delivered, false)), 0) AS DECIMAL(22,2)) AS undelivered_gmv,
       avg(CAST(arrived - order_date AS DOUBLE)) FILTER (WHERE delivered) AS avg_delivery_days
FROM tx t LEFT JOIN parcels p ON t.transaction_id = p.transaction_id
WHERE t.status = 'COMPLETED' GROUP BY seller_id
