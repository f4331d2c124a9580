-- Events of any type per event hour (the ACTIVE_USERS metric).
SELECT event_date, event_hour, count(*) AS active_users
FROM stream WHERE reason IS NULL
GROUP BY event_date, event_hour
