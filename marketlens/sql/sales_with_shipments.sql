-- One row per (transaction, shipment) pair; transactions without shipments keep one row.
SELECT t.transaction_id, t.order_date, t.status, t.total_amount,
       s.shipment_id, s.courier, s.pickup_date, s.actual_arrival, s.shipping_cost, s.status AS shipment_status
FROM tx t LEFT JOIN sh s ON t.transaction_id = s.transaction_id
