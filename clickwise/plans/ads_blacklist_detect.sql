-- Banned users with the start of the 2 s arrival batch after which their ban began (threshold 100000); stored ones have none.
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
), b AS (
  SELECT *, epoch_us(arrival_ts) // 2000000 AS batch FROM clicks
), cand AS (
  SELECT * FROM b c WHERE NOT EXISTS (SELECT 1 FROM ads_blacklist s WHERE s.user_id = c.user_id)
), pb AS (
  SELECT user_id, day, ads_id, batch, count(*) AS n FROM cand GROUP BY user_id, day, ads_id, batch
), run AS (
  SELECT *, sum(n) OVER (PARTITION BY user_id, day, ads_id ORDER BY batch) AS r FROM pb
), bans AS (
  SELECT user_id, min(batch) AS ban_batch FROM run WHERE r > 100000 GROUP BY user_id
), accepted AS (
  SELECT c.* FROM cand c LEFT JOIN bans n ON c.user_id = n.user_id
  WHERE n.ban_batch IS NULL OR c.batch <= n.ban_batch
)
SELECT user_id, CAST(NULL AS TIMESTAMP) AS banned_batch_start FROM ads_blacklist
UNION ALL
SELECT user_id, epoch_ms(ban_batch * 2000) AS banned_batch_start FROM bans
