"""The click-fraud blacklist of the ad stream, computed exactly from the whole topic.

The stream bans a user once their accepted clicks on one ad in one day exceed a threshold; the
ban starts with the next micro-batch, covers every ad and day, and never lapses. Users of the
stored blacklist are banned from the start. Because a user's counters hold only that user's own
clicks, and all of them are accepted until the ban, the stream's evolving state reduces to one
number per user: the first micro-batch after which some (day, ad) running count exceeds the
threshold. Clicks of that user are kept through that batch and dropped afterwards.

The computation counts clicks per (user, day, ad, micro-batch), which Spark combines map-side,
and takes a running sum over batches for each (user, day, ad). A hot user's window holds one row per micro-batch, never one per click.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions.formatting import colon_key
from clickwise.operators.joins import join_small
from clickwise.plans.ads import (
    BATCH_SECONDS,
    BLACKLIST_SET,
    CLICK_COUNTER_HASH,
    DEFAULT_THRESHOLD,
    arrival_batch,
    batch_start,
    day_area_city_counts,
    day_area_counts,
    minute_counts,
    parsed_clicks,
    top_ads,
    trailing_window,
)
from clickwise.schemas import AD_CLICK_COLUMNS
from clickwise.session import materialize as materialize_once
from clickwise.sources.tables import TableSource, as_source


@dataclass(frozen=True)
class BlacklistOutcome:
    """What the evolving blacklist does to a topic's clicks."""

    bans: DataFrame  # user_id, ban_batch (null for users of the stored blacklist)
    accepted: DataFrame  # clicks that pass, with the AD_CLICK columns
    dropped: DataFrame  # clicks that are dropped, with the AD_CLICK columns


def first_ban_batches(clicks: DataFrame, threshold: int, counted: DataFrame | None = None) -> DataFrame:
    """user_id and ban_batch: the first micro-batch after which a (day, ad) count exceeds threshold.

    ``clicks`` must carry a ``_batch`` column and hold only clicks of users not banned at the start.
    ``counted`` holds the counters (day, user_id, ads_id, clicks) as they stood before them.
    """
    key = ["user_id", "day", "ads_id"]
    per_batch = clicks.groupBy(*key, "_batch").agg(F.count(F.lit(1)).alias("_n"))
    if counted is not None:
        before = counted.select(*key, F.lit(None).cast("long").alias("_batch"), F.col("clicks").alias("_n"))
        per_batch = per_batch.unionByName(before)
    by_batch = Window.partitionBy(*key).orderBy(F.asc_nulls_first("_batch"))
    running = F.sum("_n").over(by_batch.rowsBetween(Window.unboundedPreceding, 0))
    crossed = per_batch.withColumn("_running", running).where(F.col("_running") > threshold)
    return crossed.groupBy("user_id").agg(F.min("_batch").alias("ban_batch")).where("ban_batch IS NOT NULL")


def apply_blacklist(
    clicks: DataFrame,
    stored: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    materialize: bool = True,
    batch_seconds: int = BATCH_SECONDS,
) -> BlacklistOutcome:
    """Split parsed clicks into accepted and dropped under the evolving blacklist.

    Micro-batch n holds the clicks that arrived in [n, n + 1) * batch_seconds after the epoch.

    The ban list is small next to the clicks; it is checkpointed to the shared checkpoint folder
    (so the clicks are scanned once to find it and lineage is cut), then broadcast to both the
    accepted and dropped sides when a size check allows.
    """
    stored_users = stored.select("user_id").distinct()
    with_batch = clicks.withColumn("_batch", arrival_batch(seconds=batch_seconds))
    candidates = join_small(with_batch, stored_users, "user_id", "left_anti")
    new_bans = first_ban_batches(candidates, threshold)
    if materialize:
        new_bans = materialize_once(new_bans)
    tagged = join_small(candidates, new_bans, "user_id", "left_outer")
    keep = F.col("ban_batch").isNull() | (F.col("_batch") <= F.col("ban_batch"))
    accepted = tagged.where(keep).select(*AD_CLICK_COLUMNS)
    late = tagged.where(~keep).select(*AD_CLICK_COLUMNS)
    banned_from_start = join_small(clicks, stored_users, "user_id", "left_semi")
    bans = stored_users.select("user_id", F.lit(None).cast("long").alias("ban_batch")).unionByName(
        new_bans.select("user_id", "ban_batch")
    )
    return BlacklistOutcome(
        bans=bans,
        accepted=accepted,
        dropped=banned_from_start.select(*AD_CLICK_COLUMNS).unionByName(late),
    )


def drop_listed(clicks: DataFrame, entries: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Clicks whose user was not on the list when their micro-batch started.

    An entry (user_id, listed_from, listed_until) holds for the micro-batches that start within
    [listed_from, listed_until); a null time stands for the start, or for no end yet. A user may have
    several entries.
    """
    start = batch_start(arrival_batch(seconds=batch_seconds), batch_seconds)
    entries = entries.select(F.col("user_id").alias("_user"), "listed_from", "listed_until")
    listed = (
        (F.col("user_id") == F.col("_user"))
        & (F.col("listed_from").isNull() | (F.col("_start") >= F.col("listed_from")))
        & (F.col("listed_until").isNull() | (F.col("_start") < F.col("listed_until")))
    )
    return clicks.withColumn("_start", start).join(entries, listed, "left_anti").select(*clicks.columns)


def click_counters(accepted: DataFrame) -> DataFrame:
    """Per-day counters of each user on each ad, with their field name in the counter hash."""
    counts = accepted.groupBy("day", "user_id", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.withColumn("field", colon_key("day", "user_id", "ads_id"))


# ---- registered queries -------------------------------------------------------------------


def _outcome(
    spark: SparkSession, tables: str | TableSource, threshold: int = DEFAULT_THRESHOLD
) -> BlacklistOutcome:
    source = as_source(tables)
    clicks = parsed_clicks(source.read(spark, "ads_log"))
    return apply_blacklist(clicks, source.read(spark, "ads_blacklist"), threshold)


def ads_blacklist_detect(
    spark: SparkSession, tables: str | TableSource, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """The final banned set: each user with the start of the batch after which the ban began."""
    bans = _outcome(spark, tables, threshold).bans
    return bans.select(
        "user_id",
        F.when(F.col("ban_batch").isNotNull(), batch_start(F.col("ban_batch")))
        .alias("banned_batch_start"),
    )


def ads_blacklist_kv(
    spark: SparkSession, tables: str | TableSource, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """What the blacklist job leaves in the key-value store: the banned set and the counter hash."""
    outcome = _outcome(spark, tables, threshold)
    members = outcome.bans.select(
        F.lit(BLACKLIST_SET).alias("store_key"), F.col("user_id").alias("field"), F.lit(None).cast("string").alias("value")
    )
    counters = click_counters(outcome.accepted).select(
        F.lit(CLICK_COUNTER_HASH).alias("store_key"), "field", F.col("clicks").cast("string").alias("value")
    )
    return members.unionByName(counters)


def ads_clean_clicks(
    spark: SparkSession, tables: str | TableSource, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """The clicks that pass the evolving blacklist: the input of every downstream analysis."""
    return _outcome(spark, tables, threshold).accepted


def ads_blacklisted_clicks(
    spark: SparkSession, tables: str | TableSource, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Audit of dropped clicks: every click of a user after that user's ban began."""
    return _outcome(spark, tables, threshold).dropped


def blacklist_click_counts(
    spark: SparkSession, tables: str | TableSource, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Final per-day click counters of each user on each ad, as the blacklist job keeps them."""
    return click_counters(_outcome(spark, tables, threshold).accepted)


def day_area_city_ads_count_clean(
    spark: SparkSession, tables: str | TableSource, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Running clicks per day, area, city and ad behind the evolving blacklist."""
    return day_area_city_counts(_outcome(spark, tables, threshold).accepted)


def day_area_ads_top3_clean(
    spark: SparkSession, tables: str | TableSource, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Top three ads per day and area behind the evolving blacklist."""
    return top_ads(day_area_counts(_outcome(spark, tables, threshold).accepted))


def last_hour_ads_trend_clean(
    spark: SparkSession, tables: str | TableSource, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Clicks per ad per minute over the trailing hour behind the evolving blacklist."""
    accepted = _outcome(spark, tables, threshold).accepted
    return minute_counts(trailing_window(accepted, "ts"))
