"""Streaming totals: changed keys only, each message once, and days that close."""

import datetime as dt
import os

from pyspark.sql import functions as F

from clickwise.plans import ads
from clickwise.schemas import ADS_LOG
from clickwise.sources.ads_topic import message_files_stream
from clickwise.streaming.realtime import keyed_state
from clickwise.streaming.totals import KEYS, closing_totals, first_deliveries, late_clicks, running_totals
from tests.compare import spark_rows
from tests.test_stream_job import BATCH_SECONDS, _split_topic


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def _changes(spark, totals, folder):
    """Run a query over what has arrived; returns its changed totals by batch, and the query."""

    def write(changed, batch_id):
        changed.select(*KEYS, "clicks").write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}")

    with keyed_state(spark):
        query = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
        query = query.trigger(availableNow=True).start()
    query.awaitTermination(600)
    assert query.exception() is None
    return spark.read.parquet(f"{folder}/changes"), query


def _final(changes):
    return changes.groupBy(*KEYS).agg(F.max_by("clicks", "batch_id").alias("clicks"))


def _clean(spark, small_dir, raw):
    stored = spark.read.parquet(os.path.join(small_dir, "ads_blacklist.parquet"))
    return ads.drop_blacklisted(ads.parsed_clicks(raw), stored)


def test_changed_totals_come_out_once_per_batch(spark, small_dir, tmp_path):
    topic = str(tmp_path / "topic")
    _split_topic(small_dir, topic)
    clicks = _clean(spark, small_dir, message_files_stream(spark, topic, max_files_per_trigger=1))
    changes, _ = _changes(spark, running_totals(clicks.withColumn("clicks", F.lit(1))), str(tmp_path))
    assert _sorted(_final(changes)) == _sorted(ads.day_area_city_ads_count(spark, small_dir))

    raw = spark.read.parquet(os.path.join(small_dir, "ads_log.parquet"))
    expected = ads.running_updates(_clean(spark, small_dir, raw), BATCH_SECONDS)
    order = expected.select("batch_start").distinct().orderBy("batch_start").collect()
    ordinal = {row.batch_start: i for i, row in enumerate(order)}
    assert sorted((r.batch_id, r.day, r.area, r.city, r.ads_id, r.clicks) for r in changes.collect()) == sorted(
        (ordinal[r.batch_start], r.day, r.area, r.city, r.ads_id, r.clicks) for r in expected.collect()
    )


def test_each_message_counts_once_and_the_offsets_seen_stay_few(spark, small_dir, tmp_path):
    topic = str(tmp_path / "topic")
    _split_topic(small_dir, topic)
    messages = first_deliveries(message_files_stream(spark, topic, max_files_per_trigger=1))

    def write(batch, batch_id):
        batch.write.mode("overwrite").parquet(str(tmp_path / "once" / f"batch_id={batch_id}"))

    with keyed_state(spark):
        query = messages.writeStream.foreachBatch(write).option("checkpointLocation", str(tmp_path / "checkpoint"))
        query = query.trigger(availableNow=True).start()
    query.awaitTermination(600)
    once = spark.read.parquet(str(tmp_path / "once")).drop("batch_id")
    assert _sorted(ads.day_area_city_counts(_clean(spark, small_dir, once))) == _sorted(ads.ads_exactly_once_counts(spark, small_dir))
    raw = spark.read.parquet(os.path.join(small_dir, "ads_log.parquet"))
    assert once.count() == raw.dropDuplicates(["topic_partition", "msg_offset"]).count() < raw.count()

    # All offsets from 0 on have come, so each partition needs a single interval.
    state = spark.read.format("statestore").option("stateVarName", "intervals").load(str(tmp_path / "checkpoint"))
    intervals = state.selectExpr("key.topic_partition", "size(value.starts) AS n").collect()
    assert {r.n for r in intervals} == {1}
    assert len(intervals) == raw.select("topic_partition").distinct().count()


def test_a_lagging_partition_loses_nothing(spark, tmp_path):
    topic = str(tmp_path / "topic")
    arrived = dt.datetime(2025, 6, 14, tzinfo=dt.timezone.utc)
    seen = []
    # Made-up messages: offsets come late, out of order and again.
    for number, offsets in enumerate(([0, 1, 5], [3, 1, 3], [4, 2, 2_000_000, 5], [2, 0])):
        spark.createDataFrame([(7, o, arrived, f"v{o}") for o in offsets], ADS_LOG).write.mode("append").parquet(topic)
        with keyed_state(spark):
            query = first_deliveries(message_files_stream(spark, topic)).writeStream.format("parquet").option("path", str(tmp_path / "once"))
            query.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
        found = sorted(r.msg_offset for r in spark.read.parquet(str(tmp_path / "once")).collect())
        seen = sorted({*seen, *offsets})
        assert found == seen, number


def test_days_close_and_late_clicks_are_counted(spark, small_dir, tmp_path):
    topic = str(tmp_path / "topic")
    _split_topic(small_dir, topic)
    retention = 60 * 60 * 1000
    clicks = _clean(spark, small_dir, message_files_stream(spark, topic, max_files_per_trigger=1))
    changes, query = _changes(spark, closing_totals(clicks, retention), str(tmp_path))

    raw = spark.read.parquet(os.path.join(small_dir, "ads_log.parquet"))
    clean = _clean(spark, small_dir, raw)
    kept = ads.within_lateness(clean, retention, batch_seconds=BATCH_SECONDS)
    assert _sorted(_final(changes)) == _sorted(ads.day_area_city_counts(kept))
    assert late_clicks(query) == clean.count() - kept.count() > 0

    # Days that ended more than the retention before the last click have left the state.
    state = spark.read.format("statestore").option("stateVarName", "clicks").load(str(tmp_path / "checkpoint"))
    days = {r.day for r in state.select("key.day").distinct().collect()}
    assert days and "2025-06-14" not in days
