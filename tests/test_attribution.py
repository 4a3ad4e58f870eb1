"""Payments credited to the last ad click, worked out by hand on clicks made up for this test."""

from datetime import UTC, datetime

from clickwise.plans.attribution import credit_last_click


def _at(day, hour, minute=0):
    return datetime(2025, 6, day, hour, minute, tzinfo=UTC)


def test_last_click_wins_across_hours_and_days(spark):
    clicks = [
        ("1", _at(1, 8), "a"),
        ("1", _at(1, 8, 30), "b"),
        ("1", _at(1, 8, 40), "a"),
        ("1", _at(3, 9, 30), "d"),
        ("1", _at(3, 9, 30), "c"),
        ("2", _at(1, 8), "b"),
        ("2", None, "e"),
    ]
    payments = [
        ("1", _at(1, 7)),  # before any click
        ("1", _at(1, 8, 35)),  # b, in the same hour
        ("1", _at(3, 9, 10)),  # a, of two days before
        ("1", _at(3, 9, 30)),  # c, the smaller of two clicks at this instant
        ("1", _at(4, 1)),  # c again
        ("2", _at(9, 1)),  # b; the click without a time earns nothing
        ("3", _at(1, 9)),  # a user who never clicked
    ]
    rows = credit_last_click(
        spark.createDataFrame(clicks, "user_id string, ts timestamp, ads_id string"),
        spark.createDataFrame(payments, "user_id string, paid_at timestamp"),
    ).collect()
    assert {r.ads_id: (r.clicks, r.payments, r.buyers) for r in rows} == {
        "a": (2, 1, 1),
        "b": (2, 2, 2),
        "c": (1, 2, 1),
        "d": (1, 0, 0),
        "e": (1, 0, 0),
        None: (0, 2, 2),
    }
