-- Well-formed ad-click messages as typed clicks: five or more fields and an integer epoch-ms first field.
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
)
SELECT topic_partition, msg_offset, arrival_ts, ts, day, minute, area, city, user_id, ads_id FROM clicks
