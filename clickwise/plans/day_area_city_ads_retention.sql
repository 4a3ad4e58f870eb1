-- Clicks per day, area, city and ad, dropping clicks older than the latest earlier-batch event time minus 60 minutes.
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
  SELECT *, epoch_us(arrival_ts) // 2000000 AS batch FROM clicks c
  WHERE NOT EXISTS (SELECT 1 FROM ads_blacklist b WHERE b.user_id = c.user_id)
), bm AS (
  SELECT batch, max(ms) AS m FROM clean GROUP BY batch
), pm AS (
  SELECT batch, max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM bm
), kept AS (
  SELECT c.* FROM clean c JOIN pm ON c.batch = pm.batch
  WHERE pm.prev IS NULL OR c.ms >= pm.prev - 3600000
)
SELECT day, area, city, ads_id, count(*) AS clicks FROM kept GROUP BY day, area, city, ads_id
