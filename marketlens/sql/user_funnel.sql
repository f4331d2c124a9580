-- One day's user funnel (2026-06-27, all platforms) as a single row; 0.0 on a zero denominator.
WITH stages AS (
  SELECT event_type, count(DISTINCT user_id) AS users
  FROM user_events WHERE starts_with(event_timestamp, '2026-06-27') GROUP BY event_type
), s AS (
  SELECT coalesce(max(users) FILTER (WHERE event_type = 'PAGE_VIEW'), 0) AS page_views,
         coalesce(max(users) FILTER (WHERE event_type = 'ADD_TO_CART'), 0) AS add_to_cart,
         coalesce(max(users) FILTER (WHERE event_type = 'CHECKOUT'), 0) AS checkouts,
         coalesce(max(users) FILTER (WHERE event_type = 'PURCHASE'), 0) AS purchases
  FROM stages
)
SELECT page_views, add_to_cart, checkouts, purchases,
       CASE WHEN page_views > 0 THEN (CAST(add_to_cart AS HUGEINT) * 20000 + page_views) // (2 * page_views) / 100.0 ELSE 0.0 END AS view_to_cart_pct,
       CASE WHEN add_to_cart > 0 THEN (CAST(checkouts AS HUGEINT) * 20000 + add_to_cart) // (2 * add_to_cart) / 100.0 ELSE 0.0 END AS cart_to_checkout_pct,
       CASE WHEN checkouts > 0 THEN (CAST(purchases AS HUGEINT) * 20000 + checkouts) // (2 * checkouts) / 100.0 ELSE 0.0 END AS checkout_to_purchase_pct,
       CASE WHEN page_views > 0 THEN (CAST(purchases AS HUGEINT) * 20000 + page_views) // (2 * page_views) / 100.0 ELSE 0.0 END AS overall_conversion_pct
FROM s
