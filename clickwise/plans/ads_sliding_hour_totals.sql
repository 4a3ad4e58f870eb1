-- Clicks per ad in every trailing hour ending at a 6 s boundary, brute force: each click joins its 600 window ends.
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
), edge AS (
  SELECT (max(ms) // 6000) * 6000 + 6000 AS last_end FROM clean
), ends AS (
  SELECT ads_id, unnest(range((ms // 6000) * 6000 + 6000, (ms // 6000) * 6000 + 6000 + 3600000, 6000)) AS e
  FROM clean
)
SELECT epoch_ms(e) AS window_end, ads_id, count(*) AS clicks
FROM ends WHERE e <= (SELECT last_end FROM edge)
GROUP BY e, ads_id
