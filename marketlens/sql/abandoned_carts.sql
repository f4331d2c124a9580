-- Carts without a purchase of the same user within an hour that is over.
WITH events AS (SELECT * FROM stream WHERE reason IS NULL)
SELECT sequence_number, user_id, event_ts, amount FROM events c
WHERE event_type = 'ADD_TO_CART' AND user_id <> 'unknown'
  AND event_ts + INTERVAL 1 HOUR <= (SELECT max(event_ts) FROM events)
  AND NOT EXISTS (SELECT 1 FROM events p WHERE p.event_type = 'PURCHASE' AND p.user_id = c.user_id
                  AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 1 HOUR)
