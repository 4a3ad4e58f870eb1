"""The ad-click stream, fed the topic as a few micro-batches, agrees with the batch computations."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickwise.plans import ads, blacklist
from clickwise.schemas import ADS_LOG
from clickwise.sinks.kv import ChangeTable
from clickwise.sources.ads_topic import blacklist_edits, message_files_stream
from clickwise.sources.tables import as_source
from clickwise.streaming.parse import start_parse_stream
from clickwise.streaming.realtime import AdsStream, StreamSettings
from tests.compare import spark_rows

BATCH_SECONDS = 6 * 3600
THRESHOLD = 2
NOON = dt.datetime(2025, 6, 14, 12, tzinfo=dt.timezone.utc)


def _split_topic(source_dir, folder):
    """Write the topic's messages as one file per arrival period, oldest first."""
    table = pq.read_table(os.path.join(source_dir, "ads_log.parquet"))
    micros = table.column("arrival_ts").cast(pa.int64()).to_pylist()
    periods = sorted({m // (BATCH_SECONDS * 1_000_000) for m in micros})
    os.makedirs(folder)
    paths = []
    for i, period in enumerate(periods):
        mask = pa.array([m // (BATCH_SECONDS * 1_000_000) == period for m in micros])
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.filter(mask), path)
        stamp = time.time() - 10_000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _run(spark, base, topic_dir, edits, settings=StreamSettings(threshold=THRESHOLD, period_seconds=BATCH_SECONDS)):
    """Run a new stream object over all messages that have arrived since the last run."""
    store = ChangeTable(spark, os.path.join(base, "store"))
    stream = AdsStream(spark, os.path.join(base, "stream"), store, settings)
    stream.start(message_files_stream(spark, topic_dir, max_files_per_trigger=1), edits, available_now=True)
    return stream, store


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def _check(spark, stream, store, source_dir):
    """Everything the stream has left equals what the batch computations find over the whole topic."""
    clicks = ads.parsed_clicks(spark.read.parquet(os.path.join(source_dir, "ads_log.parquet")))
    stored = spark.read.parquet(os.path.join(source_dir, "ads_blacklist.parquet"))
    expected = blacklist.apply_blacklist(clicks, stored, THRESHOLD, batch_seconds=BATCH_SECONDS)
    accepted = blacklist.drop_listed(clicks, stream.list_entries(), BATCH_SECONDS)
    assert _sorted(accepted) == _sorted(expected.accepted)

    contents = store.read().persist()
    for prefix, kept in {
        ads.DAY_AREA_CITY_ADS_HASH: ads.day_area_city_kv(ads.day_area_city_counts(expected.accepted)),
        ads.AREA_TOP3_HASH_PREFIX: ads.area_top3_kv(ads.top_ads(ads.day_area_counts(expected.accepted))),
        ads.LAST_HOUR_HASH: ads.last_hour_kv(ads.minute_counts(ads.trailing_window(expected.accepted))),
        ads.CLICK_COUNTER_HASH: blacklist.click_counters(expected.accepted).select(
            F.lit(ads.CLICK_COUNTER_HASH), "field", F.col("clicks").cast("string")
        ),
        ads.BLACKLIST_SET: expected.bans.select(F.lit(ads.BLACKLIST_SET), "user_id", F.lit(None).cast("string")),
    }.items():
        assert _sorted(contents.where(F.col("hash_key").startswith(prefix))) == _sorted(kept), prefix
    dropped = stream.screened().where("kind = 'clicks' AND NOT accepted").agg(F.sum("clicks")).first()[0]
    assert dropped == expected.dropped.count()


def test_stream_with_a_restart_matches_batch(spark, small_dir, tmp_path):
    staged, topic = str(tmp_path / "staged"), str(tmp_path / "topic")
    paths = _split_topic(small_dir, staged)
    assert len(paths) >= 5
    os.makedirs(topic)
    edits = blacklist_edits(spark, as_source(small_dir))
    for part in (paths[: len(paths) // 2], paths[len(paths) // 2 :]):
        for path in part:
            os.link(path, os.path.join(topic, os.path.basename(path)))
        stream, store = _run(spark, str(tmp_path), topic, edits)
    _check(spark, stream, store, small_dir)

    # A batch whose end was never recorded runs again, from the same state, and changes nothing.
    before = _sorted(store.read())
    for query in os.listdir(tmp_path / "stream" / "checkpoints"):
        commits = tmp_path / "stream" / "checkpoints" / query / "commits"
        last = max(int(name) for name in os.listdir(commits) if name.isdigit())
        for name in (str(last), f".{last}.crc"):
            if (commits / name).exists():
                (commits / name).unlink()
    stream, store = _run(spark, str(tmp_path), topic, edits)
    assert _sorted(store.read()) == before
    _check(spark, stream, store, small_dir)


def test_stream_matches_batch_on_odd_rows(spark, odd_dir, tmp_path):
    topic = str(tmp_path / "topic")
    _split_topic(odd_dir, topic)
    stream, store = _run(spark, str(tmp_path), topic, blacklist_edits(spark, as_source(odd_dir)))
    _check(spark, stream, store, odd_dir)


def test_strict_parsing_fails_on_a_malformed_message(spark, tmp_path):
    # Messages made up for this test; the second one is malformed on purpose.
    rows = [(0, 0, NOON, "1749859232858,A,B,1,2"), (0, 1, NOON, "heartbeat")]
    topic = str(tmp_path / "topic")
    spark.createDataFrame(rows, ADS_LOG).write.parquet(topic)
    for strict in (True, False):
        clicks, rejects, checkpoint = (str(tmp_path / f"{name}-{strict}") for name in ("clicks", "rejects", "checkpoint"))
        query = start_parse_stream(message_files_stream(spark, topic), clicks, rejects, checkpoint, available_now=True, strict=strict)
        if strict:
            with pytest.raises(Exception, match="MalformedMessages"):
                query.awaitTermination()
        else:
            query.awaitTermination()
            assert spark.read.parquet(clicks).count() == 1
        assert [r.reason for r in spark.read.parquet(rejects).collect()] == ["too_few_fields"]


def test_parse_stream_restart_neither_skips_nor_repeats(spark, small_dir, tmp_path):
    staged = str(tmp_path / "staged")
    paths = _split_topic(small_dir, staged)
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    half = len(paths) // 2
    clicks, rejects, checkpoint = (str(tmp_path / n) for n in ("clicks", "rejects", "checkpoint"))
    for part in (paths[:half], paths[half:]):
        for path in part:
            os.link(path, os.path.join(topic, os.path.basename(path)))
        stream = message_files_stream(spark, topic, max_files_per_trigger=1)
        query = start_parse_stream(stream, clicks, rejects, checkpoint, available_now=True)
        query.awaitTermination(600)
        assert query.exception() is None
    raw = spark.read.parquet(os.path.join(small_dir, "ads_log.parquet"))
    assert _sorted(spark.read.parquet(clicks).drop("batch_id")) == _sorted(ads.parsed_clicks(raw))
    assert _sorted(spark.read.parquet(rejects).drop("batch_id")) == _sorted(ads.rejected_messages(raw))


def _message(offset, user_id, second, clicked=NOON, ads_id=1):
    """A made-up message that arrives so many seconds after the topic's start."""
    arrival = dt.datetime(2025, 6, 14, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
    return (0, offset, arrival, f"{int(clicked.timestamp() * 1000)},A,B,{user_id},{ads_id}")


def test_bans_start_within_a_backlog_and_edits_of_the_list_take_effect(spark, tmp_path):
    topic, edits = str(tmp_path / "topic"), str(tmp_path / "edits")
    schema = "user_id string, at timestamp, listed boolean"
    settings = StreamSettings(threshold=2)

    def arrives(messages, edited):
        spark.createDataFrame(messages, ADS_LOG).coalesce(1).write.mode("append").parquet(topic)
        spark.createDataFrame(edited, schema).coalesce(1).write.mode("append").parquet(edits)
        _, store = _run(spark, str(tmp_path), topic, spark.readStream.schema(schema).parquet(edits), settings)
        contents = store.read().collect()
        counters = {r.field: r.value for r in contents if r.hash_key == ads.CLICK_COUNTER_HASH}
        return counters, {r.field for r in contents if r.hash_key == ads.BLACKLIST_SET}

    # Seven clicks in seven periods: the third one crosses the threshold, the rest come too late.
    backlog = [_message(i, "busy", 2 * i) for i in range(7)] + [_message(9, "calm", 0)]
    first = {"2025-06-14:busy:1": "3", "2025-06-14:calm:1": "1"}
    assert arrives(backlog, []) == (first, {"busy"})
    # The list gains a user from second 60 on; the click before it counts, the one after it does not.
    added = NOON.replace(hour=0, minute=1)
    second = first | {"2025-06-14:calm:1": "2"}
    assert arrives([_message(10, "calm", 59), _message(11, "calm", 60)], [("calm", added, True)]) == (second, {"busy", "calm"})
    # It loses the user again, and one who was banned for good.
    removed = [("calm", added + dt.timedelta(minutes=1), False), ("busy", added, False)]
    third = second | {"2025-06-14:calm:2": "1"}
    assert arrives([_message(12, "calm", 119), _message(13, "calm", 120, ads_id=2), _message(14, "busy", 200)], removed) == (third, {"busy"})


def test_ads_leave_the_last_hour_and_its_state(spark, tmp_path):
    topic = str(tmp_path / "topic")
    for minutes, ads_id in ((0, 1), (30, 2), (70, 2)):
        clicked = NOON + dt.timedelta(minutes=minutes)
        message = _message(minutes, "1", 43_200 + 60 * minutes, clicked, ads_id)
        spark.createDataFrame([message], ADS_LOG).write.mode("append").parquet(topic)
        stream, store = _run(spark, str(tmp_path), topic, None, StreamSettings(threshold=None))
    hour = {r.field: r.value for r in store.read().where(F.col("hash_key") == ads.LAST_HOUR_HASH).collect()}
    assert hour == {"2": '[{"12:30":1},{"13:10":1}]'}
    state = spark.read.format("statestore").option("stateVarName", "panes").load(f"{stream.folder}/checkpoints/trend")
    assert state.count() == 1
