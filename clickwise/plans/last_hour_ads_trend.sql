-- Clicks per ad and minute for event times in the hour before the first 6 s boundary after the latest click.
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
  SELECT (max(ms) // 6000) * 6000 + 6000 AS as_of FROM clean
), hour AS (
  SELECT * FROM clean WHERE ms >= (SELECT as_of FROM edge) - 3600000 AND ms < (SELECT as_of FROM edge)
)
SELECT ads_id, epoch_ms((ms // 60000) * 60000) AS minute_start,
       strftime(epoch_ms((ms // 60000) * 60000), '%H:%M') AS minute, count(*) AS clicks
FROM hour GROUP BY ads_id, ms // 60000
