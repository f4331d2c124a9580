-- Sessions reaching each funnel stage per event date and platform, with step rates.
WITH dated AS (
  SELECT CAST(try_strptime(substr(event_timestamp, 1, 10), '%Y-%m-%d') AS DATE) AS event_date,
         platform, session_id, event_type
  FROM user_events
  WHERE regexp_full_match(substr(event_timestamp, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), counts AS (
  SELECT event_date, platform,
         count(DISTINCT session_id) FILTER (WHERE event_type = 'PAGE_VIEW') AS page_views,
         count(DISTINCT session_id) FILTER (WHERE event_type = 'ADD_TO_CART') AS add_to_cart,
         count(DISTINCT session_id) FILTER (WHERE event_type = 'CHECKOUT') AS checkouts,
         count(DISTINCT session_id) FILTER (WHERE event_type = 'PURCHASE') AS purchases
  FROM dated WHERE event_date IS NOT NULL
  GROUP BY event_date, platform
)
SELECT event_date, platform, page_views, add_to_cart, checkouts, purchases,
       CASE WHEN page_views > 0 THEN (CAST(add_to_cart AS HUGEINT) * 20000 + page_views) // (2 * page_views) / 100.0 END AS view_to_cart_pct,
       CASE WHEN add_to_cart > 0 THEN (CAST(checkouts AS HUGEINT) * 20000 + add_to_cart) // (2 * add_to_cart) / 100.0 END AS cart_to_checkout_pct,
       CASE WHEN checkouts > 0 THEN (CAST(purchases AS HUGEINT) * 20000 + checkouts) // (2 * checkouts) / 100.0 END AS checkout_to_purchase_pct,
       CASE WHEN page_views > 0 THEN (CAST(purchases AS HUGEINT) * 20000 + page_views) // (2 * page_views) / 100.0 END AS overall_conversion_pct
FROM counts
ORDER BY event_date DESC, platform
