"""The blacklist queries agree with a direct batch-by-batch simulation of the stream."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from clickwise.plans import ads, blacklist
from clickwise.schemas import ADS_BLACKLIST, ADS_LOG


def _parse(value):
    if value is None:
        return None
    fields = value.split(",")
    if len(fields) < 5:
        return None
    first = fields[0]
    body = first[1:] if first[:1] in "+-" else first
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    ms = int(first)
    if not -(2**63) <= ms < 2**63:
        return None
    day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).strftime("%Y-%m-%d")
    return ms, day, fields[3], fields[4]


def simulate(messages, stored, threshold):
    """Process arrival batches in order, exactly as the stream does; return accepted keys and bans."""
    batches = collections.defaultdict(list)
    for m in messages:
        parsed = _parse(m["value"])
        if parsed is None:
            continue
        micros = int(m["arrival_ts"].timestamp() * 1_000_000)
        batches[micros // 2_000_000].append((m, parsed))
    banned = {u: None for u in stored}
    counters = collections.Counter()
    accepted = collections.Counter()
    for batch in sorted(batches):
        banned_before = set(banned)
        for m, (_, day, user, ad) in batches[batch]:
            if user in banned_before:
                continue
            accepted[(m["topic_partition"], m["msg_offset"])] += 1
            counters[(day, user, ad)] += 1
        for (day, user, ad), n in counters.items():
            if n > threshold and user not in banned:
                banned[user] = batch
    return accepted, banned, counters


@pytest.mark.parametrize("threshold", [2, 10])
def test_matches_simulation(spark, small_dir, threshold):
    messages = pq.read_table(os.path.join(small_dir, "ads_log.parquet")).to_pylist()
    stored = [r["user_id"] for r in pq.read_table(os.path.join(small_dir, "ads_blacklist.parquet")).to_pylist()]
    want_accepted, want_bans, want_counters = simulate(messages, stored, threshold)

    clean = blacklist.ads_clean_clicks(spark, small_dir, threshold=threshold)
    got_accepted = collections.Counter(
        (r.topic_partition, r.msg_offset) for r in clean.select("topic_partition", "msg_offset").collect()
    )
    assert got_accepted == want_accepted

    bans = blacklist.ads_blacklist_detect(spark, small_dir, threshold=threshold).collect()
    got_bans = {
        r.user_id: None if r.banned_batch_start is None else int(r.banned_batch_start.timestamp()) // 2
        for r in bans
    }
    assert got_bans == want_bans
    assert len(want_bans) > len(stored)

    counters = blacklist.blacklist_click_counts(spark, small_dir, threshold=threshold).collect()
    assert {(r.day, r.user_id, r.ads_id): r.clicks for r in counters} == {
        k: v for k, v in want_counters.items() if v > 0
    }
    dropped = blacklist.ads_blacklisted_clicks(spark, small_dir, threshold=threshold).count()
    parsed = ads.ads_log_parse(spark, small_dir).count()
    assert dropped + sum(want_accepted.values()) == parsed


# Ad-click messages made up for this test: three 2-second arrival batches, threshold 2.
BATCHES = [
    [
        "1563407880000,North,A,u1,1",
        "1563407881000,North,A,u1,1",
        "1563407882000,North,A,u1,1",
        "1563407883000,North,A,u1,1",
        "1563407940000,North,B,u2,1",
        "1563407941000,North,B,u2,2",
    ],
    [
        "1563407950000,North,A,u1,2",
        "1563407951000,North,B,u2,1",
        "1563407952000,North,A,u3,3",
        "1563407953000,North,A,u3,4",
        "bad,line",
    ],
    [
        "1563408060000,North,B,u2,1",
        "1563408061000,South,D,u1,1",
        "1563404280000,North,A,u4,2",
    ],
]


@pytest.fixture(scope="module")
def worked_case(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked-case"))
    base = dt.datetime(2019, 7, 18, 0, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for n, lines in enumerate(BATCHES):
        for i, line in enumerate(lines):
            arrival = base + dt.timedelta(seconds=2 * n, milliseconds=10 * i)
            rows.append((0, len(rows), arrival, line))
    spark.createDataFrame(rows, ADS_LOG).write.parquet(os.path.join(folder, "ads_log.parquet"))
    spark.createDataFrame([], ADS_BLACKLIST).write.parquet(os.path.join(folder, "ads_blacklist.parquet"))
    return folder


def test_worked_case(spark, worked_case):
    bans = blacklist.ads_blacklist_detect(spark, worked_case, threshold=2).collect()
    assert [r.user_id for r in bans] == ["u1"]

    clean = blacklist.ads_clean_clicks(spark, worked_case, threshold=2)
    per_batch = collections.Counter(
        r.n for r in clean.select((ads.arrival_batch() % 3).alias("n")).collect()
    )
    assert [per_batch[i] for i in range(3)] == [6, 3, 2]

    counts = blacklist.day_area_city_ads_count_clean(spark, worked_case, threshold=2).collect()
    assert sorted((r.day, r.city, r.ads_id, r.clicks) for r in counts) == [
        ("2019-07-17", "A", "1", 4),
        ("2019-07-17", "A", "2", 1),
        ("2019-07-17", "A", "3", 1),
        ("2019-07-17", "A", "4", 1),
        ("2019-07-17", "B", "1", 2),
        ("2019-07-17", "B", "2", 1),
        ("2019-07-18", "B", "1", 1),
    ]

    top = blacklist.day_area_ads_top3_clean(spark, worked_case, threshold=2)
    rendered = {r.hash_key: r.value for r in ads.area_top3_kv(top).collect()}
    assert rendered == {
        "area:ads:top3:2019-07-17": '[{"1":6},{"2":2},{"3":1}]',
        "area:ads:top3:2019-07-18": '[{"1":1}]',
    }

    trend = blacklist.last_hour_ads_trend_clean(spark, worked_case, threshold=2)
    rendered = {r.field: r.value for r in ads.last_hour_kv(trend).collect()}
    assert rendered == {
        "1": '[{"23:58":4},{"23:59":2},{"00:01":1}]',
        "2": '[{"23:59":1}]',
        "3": '[{"23:59":1}]',
        "4": '[{"23:59":1}]',
    }
