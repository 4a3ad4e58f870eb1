"""Column functions against plain Python on generated values."""

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickwise.functions.ads import reject_reason, utc_day, utc_minute_label
from clickwise.functions.formatting import json_pairs, percent_text


def python_percent(n: int, d: int) -> str:
    hundredths = Fraction(n * 10000, d)
    whole = hundredths.numerator // hundredths.denominator
    rest = hundredths - whole
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and whole % 2 == 1):
        whole += 1
    return f"{whole // 100}.{whole % 100:02d}%"


def test_percent_known_values(spark):
    pairs = [(1, 32), (2, 3), (1, 800), (3, 800), (0, 5), (5, 5), (1, 8), (1, 160)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.p for r in df.select(percent_text(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got == ["3.12%", "66.67%", "0.12%", "0.38%", "0.00%", "100.00%", "12.50%", "0.62%"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=50))
def test_percent_matches_exact_rounding(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.p for r in df.select(percent_text(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got == [python_percent(n, d) for n, d in pairs]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-(10**13), 10**13), min_size=1, max_size=40))
def test_day_and_minute_labels_are_utc(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    rows = df.select(utc_day(F.col("ms")).alias("d"), utc_minute_label(F.col("ms")).alias("m")).collect()
    for v, row in zip(values, rows):
        when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)
        assert row.d == when.strftime("%Y-%m-%d")
        assert row.m == when.strftime("%H:%M")


def test_reject_reasons(spark):
    # Message texts made up for this test, including malformed ones.
    values = [
        None,
        "",
        "1,2,3,4",
        "x,a,b,c,d",
        " 17,a,b,c,d",
        "99999999999999999999,a,b,c,d",
        "+5,a,b,c,d",
        "-5,a,b,c,d,extra",
        "1,a,b,c,",
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.r for r in df.select(reject_reason(F.col("value")).alias("r")).collect()]
    assert got == [
        "null_value",
        "too_few_fields",
        "too_few_fields",
        "bad_ts",
        "bad_ts",
        "bad_ts",
        None,
        None,
        None,
    ]


def test_json_pairs(spark):
    df = spark.createDataFrame([([("4", 27), ("1", 26)],)], "items array<struct<k:string,v:long>>")
    assert df.select(json_pairs(F.col("items"), "k", "v").alias("j")).first().j == '[{"4":27},{"1":26}]'


def test_extreme_and_damaged_messages_stop_nothing(spark):
    from clickwise.plans import ads

    # Made-up messages: a final newline, both ends of the 64-bit range, and a date after year 9999.
    firsts = ["17\n", str(-(2**63)), str(2**63 - 1), "300000000000000"]
    rows = [(0, i, None, f"{first},A,B,1,2") for i, first in enumerate(firsts)]
    raw = spark.createDataFrame(rows, "topic_partition int, msg_offset long, arrival_ts timestamp, value string")
    assert [(r.msg_offset, r.reason) for r in ads.rejected_messages(raw).collect()] == [(0, "bad_ts")]
    days = {r.msg_offset: r.day for r in ads.parsed_clicks(raw).select("msg_offset", "day").collect()}
    assert days[1] is None and days[2] is None and days[3] == "+11476-08-15"
