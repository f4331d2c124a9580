-- Metric items still unexpired at 2026-06-23T12:00:00Z.
SELECT DISTINCT pk, sk, value, ttl
FROM metric_items
WHERE ttl > epoch(TIMESTAMPTZ '2026-06-23 12:00:00+00')
