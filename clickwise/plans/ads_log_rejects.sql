-- Messages that cannot be parsed, with the first reason that applies.
WITH m AS (
  SELECT topic_partition, msg_offset, arrival_ts, value, string_split(value, ',') AS f FROM ads_log
), p AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS ms
  FROM m
)
SELECT topic_partition, msg_offset, arrival_ts, value,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN len(f) < 5 THEN 'too_few_fields'
            ELSE 'bad_ts' END AS reason
FROM p WHERE value IS NULL OR len(f) < 5 OR ms IS NULL
