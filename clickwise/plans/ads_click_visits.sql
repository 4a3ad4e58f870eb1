-- Each user's clicks, cut wherever more than 30 minutes pass without one.
WITH m AS (
  SELECT topic_partition, msg_offset, arrival_ts, value, string_split(value, ',') AS f FROM ads_log
), p AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS ms
  FROM m
), clicks AS (
  SELECT topic_partition, msg_offset, arrival_ts, epoch_ms(ms) AS ts,
         strftime(epoch_ms(ms), '%Y-%m-%d') AS day, strftime(epoch_ms(ms), '%H:%M') AS minute,
         f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ads_id, ms
  FROM p WHERE value IS NOT NULL AND len(f) >= 5 AND ms IS NOT NULL
), clean AS (
  SELECT * FROM clicks c
  WHERE NOT EXISTS (SELECT 1 FROM ads_blacklist b WHERE b.user_id = c.user_id)
), marked AS (
  SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) > 1800000, true) AS begins FROM clean
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ms) AS visit FROM marked
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS clicks, count(DISTINCT ads_id) AS ads
FROM numbered GROUP BY user_id, visit
