-- Per event hour, events that arrived more than 3600 seconds after they happened, and the longest delay.
SELECT event_date, event_hour, count(*) AS late_events, max(delay) AS max_delay_seconds
FROM (
  SELECT event_date, event_hour,
         CAST(trunc(epoch(CAST(arrival_ts AS TIMESTAMP)) - epoch(event_ts)) AS BIGINT) AS delay
  FROM stream WHERE reason IS NULL
)
WHERE delay > 3600
GROUP BY event_date, event_hour
