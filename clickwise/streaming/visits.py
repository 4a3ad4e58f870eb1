"""Visits: a user's ad clicks between two pauses, kept up as clicks arrive in any order.

Each micro-batch stores the visits among its own clicks, which are few rows however often somebody
clicks. Joining stored parts gives the whole visits, so a late click can still join two of them and no
state has to be kept open for it. A batch that runs again replaces its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.ads import floor_to
from clickwise.plans.ads import HOUR_MS, drop_blacklisted, parsed_clicks
from clickwise.session import scratch_path
from clickwise.sources.ads_topic import topic_source_stream
from clickwise.sources.tables import TableSource, as_source

DEFAULT_GAP_MS = 30 * 60_000


def click_parts(clicks: DataFrame) -> DataFrame:
    """Every click as a visit of its own: (user_id, first_ms, last_ms, clicks, ads)."""
    at = F.unix_millis("ts")
    counted = clicks.groupBy("user_id", at.alias("first_ms")).agg(F.count(F.lit(1)).alias("clicks"), F.collect_set("ads_id").alias("ads"))
    return counted.select("user_id", "first_ms", F.col("first_ms").alias("last_ms"), "clicks", "ads")


def join_parts(parts: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Join parts of one user's visits that lie at most ``gap_ms`` apart.

    Parts that begin in the same hour are joined first. So the second step, over all of a user's
    time, sees a few rows per hour even for an account that never stops clicking. Clicks whose time
    is outside the timestamp range have none, and count as one visit.
    """
    hour = floor_to(F.col("first_ms"), HOUR_MS)
    for keys in (["user_id", "hour"], ["user_id"]):
        earlier = Window.partitionBy(*keys).orderBy("first_ms", "last_ms")
        pause = F.col("first_ms") - F.max("last_ms").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
        timed = F.col("first_ms").isNotNull()
        begins = F.when(timed, F.coalesce(pause > gap_ms, F.lit(True))).otherwise(F.lit(False)).cast("int")
        numbered = parts.withColumn("hour", hour).withColumn("begins", begins)
        visit = F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        parts = (
            numbered.withColumn("visit", visit)
            .groupBy(*keys, "visit")
            .agg(
                F.min("first_ms").alias("first_ms"),
                F.max("last_ms").alias("last_ms"),
                F.sum("clicks").alias("clicks"),
                F.array_distinct(F.flatten(F.collect_list("ads"))).alias("ads"),
            )
            .select("user_id", "first_ms", "last_ms", "clicks", "ads")
        )
    return parts


def start_visits(
    messages: DataFrame, blacklist: DataFrame, folder: str, gap_ms: int = DEFAULT_GAP_MS, available_now: bool = False
) -> StreamingQuery:
    """Start a query that stores the parts of visits that each micro-batch of messages holds."""

    def store(batch: DataFrame, batch_id: int) -> None:
        clicks = drop_blacklisted(parsed_clicks(batch), blacklist)
        join_parts(click_parts(clicks), gap_ms).write.mode("overwrite").parquet(f"{folder}/parts/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_visits(spark: SparkSession, folder: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """All visits so far, with their clicks and the number of different ads."""
    return join_parts(spark.read.parquet(f"{folder}/parts"), gap_ms).select(
        "user_id",
        F.timestamp_millis("first_ms").alias("visit_start"),
        F.timestamp_millis("last_ms").alias("visit_end"),
        "clicks",
        F.size("ads").cast("long").alias("ads"),
    )


def ads_click_visits(spark: SparkSession, tables: str | TableSource, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Read the topic as a stream and return the visits of users who are not on the stored blacklist."""
    source, folder = as_source(tables), scratch_path(spark, "ads-click-visits")
    query = start_visits(topic_source_stream(spark, source), source.read(spark, "ads_blacklist"), folder, gap_ms, available_now=True)
    query.awaitTermination()
    return read_visits(spark, folder, gap_ms)
