"""Visits do not depend on the batches in which clicks arrive, nor on their order."""

import random

from pyspark.sql import functions as F

from clickwise.streaming.visits import click_parts, join_parts

MINUTE = 60_000


def _clicks(spark, rows):
    frame = spark.createDataFrame(rows, "user_id string, ms long, ads_id string")
    return frame.select("user_id", F.timestamp_millis("ms").alias("ts"), "ads_id")


def _rows(parts):
    return sorted(((r.user_id, r.first_ms, r.last_ms, r.clicks, len(r.ads)) for r in parts.collect()), key=repr)


def test_only_a_pause_longer_than_the_gap_ends_a_visit(spark):
    rows = [("a", 0, "x"), ("a", 30 * MINUTE, "y"), ("a", 60 * MINUTE + 1, "x"), ("b", 5, "x"), ("b", 5, "x"), ("b", None, "x"), ("b", None, "y")]
    assert _rows(join_parts(click_parts(_clicks(spark, rows)))) == sorted(
        [("a", 0, 30 * MINUTE, 2, 2), ("a", 60 * MINUTE + 1, 60 * MINUTE + 1, 1, 1), ("b", 5, 5, 2, 1), ("b", None, None, 2, 2)], key=repr
    )


def test_parts_of_late_batches_join_into_the_same_visits(spark):
    rng = random.Random(3)
    # One account never pauses; the others click now and then.
    rows = [("busy", i * 10 * MINUTE, f"ad{i % 5}") for i in range(300)]
    rows += [(f"u{rng.randrange(8)}", rng.randrange(3000) * MINUTE, f"ad{rng.randrange(9)}") for _ in range(600)]
    rng.shuffle(rows)
    stored = None
    for start in range(0, len(rows), 300):
        part = join_parts(click_parts(_clicks(spark, rows[start : start + 300])))
        stored = part if stored is None else stored.unionByName(part)

    expected = []
    for user in {row[0] for row in rows}:
        visit = []
        for _, at, ad in sorted(row for row in rows if row[0] == user) + [(user, 10**12, None)]:
            if visit and at - visit[-1][0] > 30 * MINUTE:
                expected.append((user, visit[0][0], visit[-1][0], len(visit), len({ad for _, ad in visit})))
                visit = []
            visit.append((at, ad))
    assert _rows(join_parts(stored)) == sorted(expected, key=repr)
    assert ("busy", 0, 2990 * MINUTE, 300, 5) in expected
