-- Undecodable stream records per arrival hour (UTC) and reason.
SELECT strftime(CAST(arrival_ts AS TIMESTAMP), '%Y-%m-%d') AS arrival_date,
       strftime(CAST(arrival_ts AS TIMESTAMP), '%H') AS arrival_hour,
       reason, count(*) AS records
FROM stream WHERE reason IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
