-- Payments credited to the buyer's latest ad click at or before them, per ad.
WITH m AS (
  SELECT string_split(value, ',') AS f FROM ads_log WHERE value IS NOT NULL
), c AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS ms, f[4] AS user_id, f[5] AS ads_id FROM m
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND f[4] NOT IN (SELECT user_id FROM ads_blacklist)
), l AS (
  SELECT user_id, ms, min(ads_id) AS ads_id FROM c GROUP BY user_id, ms
), p AS (
  SELECT CAST(user_id AS VARCHAR) AS user_id, epoch_ms(CAST(action_time AS TIMESTAMP)) AS ms
  FROM user_visit_action
  WHERE (click_category_id IS NULL OR click_category_id = -1)
    AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL
), g AS (
  SELECT l.ads_id, p.user_id FROM p ASOF LEFT JOIN l ON p.user_id = l.user_id AND p.ms >= l.ms
), a AS (
  SELECT ads_id, count(*) AS payments, count(DISTINCT user_id) AS buyers FROM g GROUP BY ads_id
), n AS (
  SELECT ads_id, count(*) AS clicks FROM c GROUP BY ads_id
)
SELECT coalesce(n.ads_id, a.ads_id) AS ads_id, coalesce(clicks, 0) AS clicks,
       coalesce(payments, 0) AS payments, coalesce(buyers, 0) AS buyers
FROM n FULL JOIN a ON n.ads_id = a.ads_id
