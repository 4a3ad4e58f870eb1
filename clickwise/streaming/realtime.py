"""The ad-click stream: one screened stream that feeds totals, top ads, the last-hour trend and the ban list.

One query reads the topic, keeps the users' counters and bans in Spark's state store
(``screening``) and appends the screened counts to a table through Spark's exactly-once file sink. The
other queries each stream that table into a part of the key-value store, with state of their own:

* ``totals``: the ``day:area:city:ads`` hash;
* ``leaders``: the ``area:ads:top3:<day>`` hashes;
* ``trend``: the ``last:hour:clcik`` hash, which ads leave with their last click in the window;
* ``members``: the ``blacklist`` set and the ``day:userId:adsId`` hash of click counters.

Each query resumes from its own checkpoint, which holds its offsets and its state together. They can run
in one session or in several. Everything lies under one folder on storage that all executors reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickwise.functions.formatting import colon_key
from clickwise.plans.ads import (
    BATCH_SECONDS,
    BLACKLIST_SET,
    CLICK_COUNTER_HASH,
    DEFAULT_THRESHOLD,
    HOUR_MS,
    batch_start,
    day_area_city_kv,
    parsed_clicks,
)
from clickwise.session import scratch_path
from clickwise.sinks.kv import ChangeTable, KeyValueStore
from clickwise.sources.ads_topic import blacklist_edits, topic_source_stream
from clickwise.sources.tables import TableSource, as_source
from clickwise.streaming.leaders import area_leaders, leader_changes
from clickwise.streaming.screening import CLICKS, COUNTER, FROM_THE_START, MEMBER, SCREENED, screen_clicks
from clickwise.streaming.totals import running_totals
from clickwise.streaming.trailing import trailing_minutes, trend_changes

# Keyed state needs RocksDB. Queries with a single stateful operator can judge lateness by the newest
# watermark; those with several must wait for one more batch.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
FILES_PER_BATCH = 64


@dataclass(frozen=True)
class StreamSettings:
    """Parameters of the stream. Without a threshold, only the stored blacklist screens the clicks."""

    threshold: int | None = DEFAULT_THRESHOLD
    window_ms: int = HOUR_MS
    period_seconds: int = BATCH_SECONDS


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within can hold keyed state; the session's own settings stay as they are."""
    before = {name: spark.conf.get(name) for name in STATE_CONF}
    try:
        for name, value in STATE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class AdsStream:
    """The stream's queries and what they leave under one folder."""

    def __init__(self, spark: SparkSession, folder: str, store: KeyValueStore, settings: StreamSettings = StreamSettings()):
        self.spark, self.folder, self.store, self.settings = spark, folder.rstrip("/"), store, settings
        self.screened_path = f"{self.folder}/screened"

    def start(
        self, messages: DataFrame, edits: DataFrame | None = None, processing_time: str = "2 seconds", available_now: bool = False
    ) -> list[StreamingQuery]:
        """Start all queries, over a stream of topic messages and one of edits of the stored blacklist.

        With ``available_now`` each query takes what there is and ends before the next one starts.
        """
        screened = screen_clicks(parsed_clicks(messages), edits, self.settings.threshold, self.settings.period_seconds)
        outputs: dict[str, Callable[[], DataStreamWriter]] = {
            "screening": lambda: screened.writeStream.format("parquet").partitionBy("kind").option("path", self.screened_path),
            "totals": lambda: self._stored("totals", running_totals(self._accepted()), day_area_city_kv),
            "leaders": lambda: self._stored("leaders", area_leaders(self._accepted()), leader_changes),
            "trend": lambda: self._stored("trend", trailing_minutes(self._accepted(), self.settings.window_ms), trend_changes),
            "members": lambda: self._stored("members", self._screened().where(F.col("kind") != CLICKS), member_changes, "append"),
        }
        self._make_folder()
        queries = []
        with keyed_state(self.spark):
            for name, output in outputs.items():
                writer = output().option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
                queries.append(writer.trigger(**trigger).start())
                if available_now:
                    queries[-1].awaitTermination()
        return queries

    def _make_folder(self) -> None:
        """The screened table must exist before other queries can wait for its rows."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.screened_path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def _screened(self) -> DataFrame:
        return self.spark.readStream.schema(SCREENED).parquet(self.screened_path)

    def _accepted(self) -> DataFrame:
        return self._screened().where((F.col("kind") == CLICKS) & F.col("accepted"))

    def _stored(
        self, name: str, changed: DataFrame, render: Callable[[DataFrame], DataFrame], output_mode: str = "update"
    ) -> DataStreamWriter:
        def write(batch: DataFrame, batch_id: int) -> None:
            changes = render(batch)
            if "removed" not in changes.columns:
                changes = changes.withColumn("removed", F.lit(False))
            self.store.write(changes, name, batch_id)

        return changed.writeStream.outputMode(output_mode).foreachBatch(write)

    # -- what the stream has found so far --

    def screened(self) -> DataFrame:
        """Counts of accepted and dropped clicks, changed counters and list members."""
        return self.spark.read.schema(SCREENED).parquet(self.screened_path)

    def list_entries(self) -> DataFrame:
        """(user_id, listed_from, listed_until): who was kept out when, by a ban or by the stored list.

        A null time stands for the start, or for no end yet.
        """
        members = self.screened().where(F.col("kind") == MEMBER)
        banned = F.col("clicks").isNotNull()
        seconds = self.settings.period_seconds
        following = F.lead("period").over(Window.partitionBy("user_id").orderBy("period"))
        listed = members.where(~banned).withColumn("until", following).where("accepted")
        return listed.select(
            "user_id",
            F.when(F.col("period") != FROM_THE_START, batch_start(F.col("period"), seconds)).alias("listed_from"),
            batch_start(F.col("until"), seconds).alias("listed_until"),
        ).unionByName(
            members.where(banned).select(
                "user_id", batch_start(F.col("period") + 1, seconds).alias("listed_from"), F.lit(None).cast("timestamp").alias("listed_until")
            )
        )


def member_changes(screened: DataFrame) -> DataFrame:
    """The changed members of the blacklist set and fields of the counter hash, the last change of each."""
    member = F.col("kind") == MEMBER
    changes = screened.where(F.col("kind").isin(MEMBER, COUNTER)).select(
        F.when(member, F.lit(BLACKLIST_SET)).otherwise(F.lit(CLICK_COUNTER_HASH)).alias("hash_key"),
        F.when(member, F.col("user_id")).otherwise(colon_key("day", "user_id", "ads_id")).alias("field"),
        F.when(~member, F.col("clicks").cast("string")).alias("value"),
        (member & ~F.coalesce("accepted", F.lit(False))).alias("removed"),
        # Counters only grow, and a ban outlasts every edit of the stored list.
        F.when(~member | F.col("clicks").isNotNull(), F.lit(2**62) + F.coalesce("clicks", F.lit(0))).otherwise(F.col("period")).alias("_order"),
    )
    newest = changes.groupBy("hash_key", "field").agg(F.max_by(F.struct("value", "removed"), "_order").alias("newest"))
    return newest.select("hash_key", "field", "newest.*")


# ---- registered queries -------------------------------------------------------------------


def run_topic(
    spark: SparkSession, tables: str | TableSource, settings: StreamSettings = StreamSettings(), files_per_batch: int = FILES_PER_BATCH
) -> tuple[AdsStream, ChangeTable]:
    """Run the stream over all messages of the topic table in ``tables``, then stop."""
    source = as_source(tables)
    folder = scratch_path(spark, "ads-stream")
    store = ChangeTable(spark, f"{folder}/store")
    stream = AdsStream(spark, folder, store, settings)
    stream.start(topic_source_stream(spark, source, max_files_per_trigger=files_per_batch), blacklist_edits(spark, source), available_now=True)
    return stream, store


def realtime_ads_run(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """The streaming entry point over the whole topic; returns the key-value hashes and sets it leaves."""
    _, store = run_topic(spark, tables)
    return store.read()
