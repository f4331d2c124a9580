-- Latest known status of each shipment by position in the feed.
WITH known AS (
  SELECT DISTINCT feed_seq, received_at, trim(shipment_id, ' ') AS shipment_id, upper(trim(status, ' ')) AS status FROM shipment_updates
)
SELECT shipment_id, arg_max(status, feed_seq) AS status, max(feed_seq) AS feed_seq, arg_max(received_at, feed_seq) AS received_at, count(*) AS updates
FROM known WHERE shipment_id <> '' AND status IN ('PICKED_UP', 'IN_TRANSIT', 'DELIVERED', 'RETURNED')
GROUP BY shipment_id
