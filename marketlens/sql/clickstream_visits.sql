-- Visits of each user: a new one starts more than 1800 seconds after the user's last event.
WITH parsed AS (
  SELECT DISTINCT ON (event_id) user_id, event_type,
         regexp_extract(event_timestamp, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$',
                        ['d', 'rest', 'hh', 'mi', 'secpart', 'ss', 'frac', 'zone']) AS p
  FROM user_events
), timed AS (
  SELECT user_id, event_type,
         CASE WHEN try_strptime(p.d, '%Y-%m-%d') IS NOT NULL
           THEN TRY_CAST(p.d || ' ' || CASE WHEN p.hh = '' THEN '00:00:00' ELSE p.hh || ':' || p.mi || ':' || CASE WHEN p.ss = '' THEN '00' ELSE p.ss END || p.frac END AS TIMESTAMP) END AS ts
  FROM parsed
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 1800 SECOND, true) AS starts
  FROM timed WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events, count(*) FILTER (WHERE event_type = 'PURCHASE') AS purchases,
       ['PAGE_VIEW', 'ADD_TO_CART', 'CHECKOUT', 'PURCHASE'][max(list_position(['PAGE_VIEW', 'ADD_TO_CART', 'CHECKOUT', 'PURCHASE'], event_type))] AS furthest_stage
FROM numbered GROUP BY user_id, visit
