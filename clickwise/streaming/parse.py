"""Parse the ad-click topic as a stream, with a rejects output beside the clicks.

Each micro-batch writes its typed clicks and its rejected messages to folders named by batch id,
so a batch that runs again after a failure overwrites its own output, and the checkpointed
source offsets make a restart resume where the last committed batch ended.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickwise.plans.ads import parsed_clicks, rejected_messages
from clickwise.schemas import AD_CLICK_COLUMNS
from clickwise.session import scratch_path
from clickwise.sources.ads_topic import topic_source_stream
from clickwise.sources.tables import TableSource, as_source


class MalformedMessages(ValueError):
    """A micro-batch held messages that cannot be parsed while parsing is strict."""


def raise_on_rejects(spark: SparkSession, rejects_path: str, batch_id: int) -> None:
    first = spark.read.parquet(rejects_path).select("topic_partition", "msg_offset", "reason").first()
    if first is not None:
        raise MalformedMessages(
            f"batch {batch_id}: message {first.topic_partition}/{first.msg_offset} is malformed ({first.reason})"
        )


def start_parse_stream(
    raw_stream: DataFrame,
    clicks_path: str,
    rejects_path: str,
    checkpoint_location: str,
    available_now: bool = False,
    processing_time: str = "2 seconds",
    strict: bool = False,
) -> StreamingQuery:
    """Start a query that writes parsed clicks and rejected messages per micro-batch.

    With ``strict`` a batch holding a malformed message fails, after its rejects are written.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejects = f"{rejects_path}/batch_id={batch_id}"
            rejected_messages(batch).write.mode("overwrite").parquet(rejects)
            if strict:
                raise_on_rejects(batch.sparkSession, rejects, batch_id)
            parsed_clicks(batch).write.mode("overwrite").parquet(f"{clicks_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = raw_stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


def _parse_topic(spark: SparkSession, tables: str | TableSource) -> str:
    base = scratch_path(spark, "ads-log-parse")
    stream = topic_source_stream(spark, as_source(tables))
    query = start_parse_stream(
        stream, f"{base}/clicks", f"{base}/rejects", f"{base}/checkpoint", available_now=True
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return base


def ads_log_parse_stream(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Read the ad-click topic as a stream and return every well-formed message as a click."""
    base = _parse_topic(spark, tables)
    return spark.read.parquet(f"{base}/clicks").select(*AD_CLICK_COLUMNS)


def ads_log_rejects_stream(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Read the ad-click topic as a stream and return the quarantined messages with reasons."""
    base = _parse_topic(spark, tables)
    return spark.read.parquet(f"{base}/rejects").select(
        "topic_partition", "msg_offset", "arrival_ts", "value", "reason"
    )
