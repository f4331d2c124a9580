-- Distinct users per event hour.
SELECT event_date, event_hour, count(DISTINCT user_id) AS unique_users
FROM stream WHERE reason IS NULL
GROUP BY event_date, event_hour
