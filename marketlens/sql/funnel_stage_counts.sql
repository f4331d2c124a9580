-- Distinct users and events per event type on 2026-06-27, all platforms, in funnel order.
SELECT event_type, count(DISTINCT user_id) AS users, count(*) AS events
FROM user_events
WHERE starts_with(event_timestamp, '2026-06-27')
GROUP BY event_type
ORDER BY CASE event_type WHEN 'PAGE_VIEW' THEN 0 WHEN 'ADD_TO_CART' THEN 1 WHEN 'CHECKOUT' THEN 2
                         WHEN 'PURCHASE' THEN 3 ELSE 4 END, event_type NULLS LAST
