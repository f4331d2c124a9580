-- GMV and order count per event hour from events of type exactly PURCHASE.
SELECT event_date, event_hour, CAST(sum(amount) AS DECIMAL(28,2)) AS gmv, count(*) AS order_count
FROM stream WHERE reason IS NULL AND event_type = 'PURCHASE'
GROUP BY event_date, event_hour
