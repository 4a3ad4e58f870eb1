"""Ad-click analyses over the message topic, as batch computations.

The streaming job (``clickwise.streaming``) applies the same functions to each micro-batch; the
functions here compute the result the stream stands at once it has read the whole topic, which is
what reports, backfills and reconciliation runs need. With only the stored blacklist filtering,
counts do not depend on where micro-batches fall, so one pass over the topic is exact.

Micro-batch n of the stream holds the messages whose arrival time lies in [2n, 2n + 2) seconds
after the epoch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions.ads import (
    epoch_ms_of,
    first_field,
    floor_to,
    message_fields,
    reject_reason,
    timestamp_of,
    utc_day,
    utc_minute_label,
)
from clickwise.functions.formatting import colon_key, json_pairs
from clickwise.operators.joins import join_small
from clickwise.operators.topk import top_k_rows
from clickwise.schemas import AD_CLICK_COLUMNS
from clickwise.sources.tables import TableSource, as_source

BATCH_SECONDS = 2
PANE_MS = 6_000
HOUR_MS = 3_600_000
TOP_ADS = 3
DEFAULT_THRESHOLD = 100_000

# Names of the key-value hashes the stream writes.
DAY_AREA_CITY_ADS_HASH = "day:area:city:ads"
AREA_TOP3_HASH_PREFIX = "area:ads:top3:"
LAST_HOUR_HASH = "last:hour:clcik"
CLICK_COUNTER_HASH = "day:userId:adsId"
BLACKLIST_SET = "blacklist"


# ---- parsing -------------------------------------------------------------------------------


def parsed_clicks(raw: DataFrame) -> DataFrame:
    """Well-formed messages as typed clicks, every delivery kept, with the AD_CLICK columns.

    The message is split into fields once, in the final projection, after a filter that needs
    no split.
    """
    value = F.col("value")
    parsed = raw.where(reject_reason(value).isNull()).select(
        "topic_partition",
        "msg_offset",
        "arrival_ts",
        epoch_ms_of(first_field(value)).alias("_ts_ms"),
        F.slice(message_fields(value), 2, 4).alias("_fields"),
    )
    ts_ms = F.col("_ts_ms")
    fields = F.col("_fields")
    return parsed.select(
        "topic_partition",
        "msg_offset",
        "arrival_ts",
        timestamp_of(ts_ms).alias("ts"),
        utc_day(ts_ms).alias("day"),
        utc_minute_label(ts_ms).alias("minute"),
        F.get(fields, 0).alias("area"),
        F.get(fields, 1).alias("city"),
        F.get(fields, 2).alias("user_id"),
        F.get(fields, 3).alias("ads_id"),
    )


def rejected_messages(raw: DataFrame) -> DataFrame:
    """Messages that cannot be parsed, as given, with the first reason that applies."""
    reason = reject_reason(F.col("value"))
    return raw.select("topic_partition", "msg_offset", "arrival_ts", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def arrival_batch(arrival_ts: str = "arrival_ts", seconds: int = BATCH_SECONDS) -> Column:
    """The micro-batch number of an arrival time: whole ``seconds`` periods since the epoch."""
    micros = F.unix_micros(F.col(arrival_ts))
    period = seconds * 1_000_000
    return F.call_function("div", floor_to(micros, period), F.lit(period))


def batch_start(batch: Column, seconds: int = BATCH_SECONDS) -> Column:
    return F.timestamp_seconds(batch * F.lit(seconds))


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not in the stored blacklist (a fixed-size table, broadcast if small)."""
    return join_small(clicks, blacklist.select("user_id"), "user_id", "left_anti")


# ---- counts and rankings -------------------------------------------------------------------


def day_area_city_counts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("day", "area", "city", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))


def day_area_counts(clicks_or_counts: DataFrame, summed: bool = False) -> DataFrame:
    """Clicks per (day, area, ad), from clicks or by summing per-city counts over cities."""
    if summed:
        return clicks_or_counts.groupBy("day", "area", "ads_id").agg(
            F.sum("clicks").cast("long").alias("clicks")
        )
    return clicks_or_counts.groupBy("day", "area", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))


def top_ads(totals: DataFrame, k: int = TOP_ADS) -> DataFrame:
    """The k best ads per (day, area): clicks descending, then ad id ascending as text."""
    ranked = top_k_rows(totals, ["day", "area"], [F.desc("clicks"), F.asc("ads_id")], k)
    return ranked.select("day", "area", F.col("rank").cast("int").alias("rank"), "ads_id", "clicks")


def minute_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per ad and UTC event minute; minutes without clicks have no row."""
    ms = F.unix_millis("ts")
    per_minute = clicks.groupBy("ads_id", floor_to(ms, 60_000).alias("_minute_ms")).agg(
        F.count(F.lit(1)).alias("clicks")
    )
    return per_minute.select(
        "ads_id",
        F.timestamp_millis("_minute_ms").alias("minute_start"),
        utc_minute_label(F.col("_minute_ms")).alias("minute"),
        "clicks",
    )


def next_pane_after(latest_ms: Column, pane_ms: int = PANE_MS) -> Column:
    """The first multiple of pane_ms strictly after latest_ms."""
    return floor_to(latest_ms, pane_ms) + F.lit(pane_ms)


def trailing_window(
    clicks: DataFrame,
    time_col: str = "ts",
    as_of: datetime | None = None,
    length_ms: int = HOUR_MS,
) -> DataFrame:
    """Clicks with time_col in [as_of - length, as_of).

    By default as_of is the first 6-second boundary strictly after the latest time_col; it is
    computed by Spark as a scalar subquery, not collected to the driver.
    """
    us = F.unix_micros(F.col(time_col))
    if as_of is None:
        end = next_pane_after(clicks.select(F.max(us)).scalar(), PANE_MS * 1000)
    else:
        end = F.unix_micros(F.lit(as_of).cast("timestamp"))
    return clicks.where((us >= end - F.lit(length_ms * 1000)) & (us < end))


def sliding_totals(
    clicks: DataFrame, length_ms: int = HOUR_MS, slide_ms: int = PANE_MS
) -> DataFrame:
    """Clicks per ad in every trailing window of length_ms ending at each slide_ms boundary.

    A click at t lies in the windows whose end e is a multiple of slide_ms with
    t < e <= t + length_ms. Instead of copying each click into all those windows, clicks are
    counted per (ad, pane), each pane adds its count where its windows begin and removes it where
    they end, and a running sum per ad gives a piecewise-constant count. Each constant stretch is
    then expanded to its window ends. The work is proportional to the output, and a hot ad's
    window holds one row per change point, not one per click. Window ends run up to the first
    boundary strictly after the latest click; only windows with clicks are returned.
    """
    ms = F.unix_millis("ts")
    panes = clicks.groupBy(
        "ads_id", next_pane_after(ms, slide_ms).alias("_start")
    ).agg(F.count(F.lit(1)).alias("_n"))
    changes = panes.select("ads_id", F.col("_start").alias("_t"), F.col("_n").alias("_d")).unionByName(
        panes.select(
            "ads_id", (F.col("_start") + F.lit(length_ms)).alias("_t"), (-F.col("_n")).alias("_d")
        )
    )
    changes = changes.groupBy("ads_id", "_t").agg(F.sum("_d").alias("_d"))
    last_end = next_pane_after(clicks.select(F.max(ms)).scalar(), slide_ms)
    by_time = Window.partitionBy("ads_id").orderBy("_t")
    stretches = (
        changes.withColumn(
            "_level",
            F.sum("_d").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .withColumn("_next", F.lead("_t").over(by_time))
        .where((F.col("_level") > 0) & (F.col("_t") <= last_end))
    )
    stop = F.least(F.col("_next") - F.lit(slide_ms), last_end)
    ends = stretches.select(
        "ads_id",
        F.col("_level").cast("long").alias("clicks"),
        F.explode(F.sequence(F.col("_t"), stop, F.lit(slide_ms).cast("long"))).alias("_end"),
    )
    return ends.select(F.timestamp_millis("_end").alias("window_end"), "ads_id", "clicks")


# ---- key-value renderings ------------------------------------------------------------------


def day_area_city_kv(counts: DataFrame, hash_key: str = DAY_AREA_CITY_ADS_HASH) -> DataFrame:
    return counts.select(
        F.lit(hash_key).alias("hash_key"),
        colon_key("day", "area", "city", "ads_id").alias("field"),
        F.col("clicks").cast("string").alias("value"),
    )


def area_top3_kv(top: DataFrame, prefix: str = AREA_TOP3_HASH_PREFIX) -> DataFrame:
    """One field per (day, area): its top ads as a JSON list in rank order."""
    grouped = top.groupBy("day", "area").agg(
        F.array_sort(F.collect_list(F.struct("rank", "ads_id", "clicks"))).alias("_top")
    )
    return grouped.select(
        F.concat(F.lit(prefix), F.col("day")).alias("hash_key"),
        F.col("area").alias("field"),
        json_pairs(F.col("_top"), "ads_id", "clicks").alias("value"),
    )


def last_hour_kv(per_minute: DataFrame, hash_key: str = LAST_HOUR_HASH) -> DataFrame:
    """One field per ad: its per-minute clicks as a JSON list ordered by minute time."""
    grouped = per_minute.groupBy("ads_id").agg(
        F.array_sort(F.collect_list(F.struct("minute_start", "minute", "clicks"))).alias("_mins")
    )
    return grouped.select(
        F.lit(hash_key).alias("hash_key"),
        F.col("ads_id").alias("field"),
        json_pairs(F.col("_mins"), "minute", "clicks").alias("value"),
    )


# ---- registered queries -------------------------------------------------------------------


def _raw(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    return as_source(tables).read(spark, "ads_log")


def clean_stored(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Parsed clicks minus those of users in the stored blacklist."""
    source = as_source(tables)
    return drop_blacklisted(parsed_clicks(_raw(spark, source)), source.read(spark, "ads_blacklist"))


def ads_log_parse(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Every well-formed ad-click message as a typed click row."""
    return parsed_clicks(_raw(spark, tables)).select(*AD_CLICK_COLUMNS)


def ads_log_rejects(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Every message that cannot be parsed, with the reason."""
    return rejected_messages(_raw(spark, tables))


def ads_fraud_candidates(
    spark: SparkSession, tables: str | TableSource, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Every (day, user, ad) of the whole log whose clicks exceed the threshold; no blacklist."""
    clicks = parsed_clicks(_raw(spark, tables))
    counts = clicks.groupBy("day", "user_id", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.where(F.col("clicks") > threshold)


def day_area_city_ads_count(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Running click totals per day, area, city and ad at the end of the stream."""
    return day_area_city_counts(clean_stored(spark, tables))


def day_area_ads_totals(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Total clicks per day, area and ad, all ads, before ranking."""
    return day_area_counts(clean_stored(spark, tables))


def day_area_ads_top3(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """The three most-clicked ads per day and area at the end of the stream."""
    return top_ads(day_area_counts(clean_stored(spark, tables)))


def ads_minute_clicks(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Clicks per ad per event minute over the whole stream."""
    return minute_counts(clean_stored(spark, tables))


def last_hour_ads_trend(
    spark: SparkSession, tables: str | TableSource, as_of: datetime | None = None
) -> DataFrame:
    """Clicks per ad per minute over the trailing hour of event time."""
    return minute_counts(trailing_window(clean_stored(spark, tables), "ts", as_of))


def last_hour_ads_trend_arrival(
    spark: SparkSession, tables: str | TableSource, as_of: datetime | None = None
) -> DataFrame:
    """Clicks per ad per event minute for the clicks that arrived in the trailing hour."""
    return minute_counts(trailing_window(clean_stored(spark, tables), "arrival_ts", as_of))


def ads_sliding_hour_totals(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Clicks per ad in every trailing hour, sliding every 6 seconds across the stream."""
    return sliding_totals(clean_stored(spark, tables))


def day_area_city_ads_kv(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """The 'day:area:city:ads' hash as it stands at the end of the stream."""
    return day_area_city_kv(day_area_city_counts(clean_stored(spark, tables)))


def area_ads_top3_kv(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """The per-day 'area:ads:top3:<day>' hashes: each area's top three ads as JSON."""
    return area_top3_kv(top_ads(day_area_counts(clean_stored(spark, tables))))


def last_hour_click_kv(
    spark: SparkSession, tables: str | TableSource, as_of: datetime | None = None
) -> DataFrame:
    """The last-hour hash: each ad's per-minute clicks in the trailing hour as JSON."""
    return last_hour_kv(minute_counts(trailing_window(clean_stored(spark, tables), "ts", as_of)))


def ads_exactly_once_counts(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Running totals in which each topic message counts once however often delivered.

    A message is identified by (topic_partition, msg_offset); its copies are identical.
    """
    source = as_source(tables)
    distinct = _raw(spark, source).dropDuplicates(["topic_partition", "msg_offset"])
    clicks = drop_blacklisted(parsed_clicks(distinct), source.read(spark, "ads_blacklist"))
    return day_area_city_counts(clicks)


def ads_start_latest_counts(
    spark: SparkSession, tables: str | TableSource, start_at: datetime | None = None
) -> DataFrame:
    """Running totals of a job first started at start_at with no committed offsets.

    Such a job reads from the latest offset, so only messages arriving at or after start_at
    count. By default the job starts halfway through the topic's arrival span.
    """
    raw = _raw(spark, tables)
    if start_at is None:
        span = raw.select(
            ((F.unix_micros(F.min("arrival_ts")) + F.unix_micros(F.max("arrival_ts"))) / 2)
            .cast("long")
        ).scalar()
        start = F.timestamp_micros(span)
    else:
        start = F.lit(start_at).cast("timestamp")
    source = as_source(tables)
    later = raw.where(F.col("arrival_ts") >= start)
    clicks = drop_blacklisted(parsed_clicks(later), source.read(spark, "ads_blacklist"))
    return day_area_city_counts(clicks)


def running_updates(clicks: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """The totals a stream upserts per micro-batch: for each batch and each key with new clicks
    in it, the key's running total through that batch. Keys without new clicks emit nothing."""
    keys = ["day", "area", "city", "ads_id"]
    per_batch = clicks.groupBy(*keys, arrival_batch(seconds=batch_seconds).alias("_batch")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    running = F.sum("_n").over(
        Window.partitionBy(*keys).orderBy("_batch").rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_batch.select(
        batch_start(F.col("_batch"), batch_seconds).alias("batch_start"),
        *keys,
        running.cast("long").alias("clicks"),
    )


def within_lateness(
    clicks: DataFrame, retention_ms: int, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Clicks not later than the stream's watermark allows.

    The watermark of micro-batch n is the latest event time among clicks of batches before n,
    minus the retention; a click of batch n with an earlier event time is dropped. The latest
    earlier event time is a prefix maximum over batches, taken in two levels so that no window
    holds more than one arrival day of per-batch maxima: within each arrival day, then across
    days.
    """
    ms = F.unix_millis("ts")
    tagged = clicks.withColumn("_batch", arrival_batch(seconds=batch_seconds)).withColumn("_ms", ms)
    per_batch = tagged.groupBy("_batch").agg(F.max("_ms").alias("_max"))
    per_batch = per_batch.withColumn(
        "_arrival_day",
        F.call_function("div", F.col("_batch"), F.lit(max(1, 86_400 // batch_seconds))),
    )
    earlier_in_day = F.max("_max").over(
        Window.partitionBy("_arrival_day").orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    )
    day_max = per_batch.groupBy("_arrival_day").agg(F.max("_max").alias("_day_max"))
    earlier_days = day_max.select(
        "_arrival_day",
        F.max("_day_max")
        .over(Window.orderBy("_arrival_day").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_day"),
    )
    marks = per_batch.withColumn("_in_day", earlier_in_day).join(earlier_days, "_arrival_day")
    marks = marks.select(
        "_batch",
        (F.greatest("_in_day", "_before_day") - F.lit(retention_ms)).alias("_watermark"),
    )
    # One row per micro-batch: bounded by the stream's time span, not by its volume.
    kept = join_small(tagged, marks, "_batch").where(
        F.col("_watermark").isNull() | (F.col("_ms") >= F.col("_watermark"))
    )
    return kept.select(*clicks.columns)


def day_area_city_ads_updates(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Per micro-batch, the running totals of the keys that changed in it, as upserted."""
    return running_updates(clean_stored(spark, tables))


DEFAULT_RETENTION_MS = 60 * 60 * 1000


def day_area_city_ads_retention(
    spark: SparkSession, tables: str | TableSource, retention_ms: int = DEFAULT_RETENTION_MS
) -> DataFrame:
    """Running totals with a lateness limit: clicks behind the watermark are dropped."""
    return day_area_city_counts(within_lateness(clean_stored(spark, tables), retention_ms))


def ads_city_area_mismatch(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Clicks whose message files a known city under another area than the city table does.

    The ad server and the shop's city table can disagree about a city's sales area; regional ad
    reports then split that city's clicks. One row per (city, message area, table area) with the
    clicks of the whole topic, repeats included and no blacklist applied. City names compare
    exactly; a city the table files under no area disagrees with every message area. If several
    cities share a name, a message agrees when one of them lies in its area.
    """
    source = as_source(tables)
    cities = source.read(spark, "city_info").select(
        F.col("city_name").alias("city"), F.col("area").alias("table_area")
    )
    clicks = parsed_clicks(_raw(spark, source)).select("city", "area")
    per_city = clicks.groupBy("city", "area").agg(F.count(F.lit(1)).alias("clicks"))
    areas = cities.groupBy("city").agg(
        F.min("table_area").alias("table_area"), F.collect_set("table_area").alias("_areas")
    )
    joined = join_small(per_city, areas, "city")
    return joined.where(~F.coalesce(F.array_contains("_areas", F.col("area")), F.lit(False))).select(
        "city", F.col("area").alias("message_area"), "table_area", "clicks"
    )
