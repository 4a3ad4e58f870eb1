"""Parsing ad-click messages and deriving their time labels.

A message is the text ``ts,area,city,user_id,ads_id`` where ``ts`` is epoch milliseconds; fields
beyond the fifth are ignored and nothing is trimmed. Day and minute labels are computed from the
epoch value with integer arithmetic, so they are UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_MINUTE = 60_000
# Largest |epoch ms| that still fits Spark's microsecond timestamps.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775

REASON_NULL = "null_value"
REASON_FIELDS = "too_few_fields"
REASON_TS = "bad_ts"

MIN_FIELDS = 5
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"  # $ would also match before a final newline


def message_fields(value: Column) -> Column:
    """All comma-separated fields of a message, empty ones included."""
    return F.split(value, ",", -1)


def epoch_ms_of(first_field: Column) -> Column:
    """The first field as a signed 64-bit integer, or null when it is not one."""
    return F.when(first_field.rlike(_INTEGER_TEXT), first_field.try_cast("long"))


def first_field(value: Column) -> Column:
    """The text before the first comma, or all of it when there is none."""
    return F.substring_index(value, ",", 1)


def has_fields(value: Column, n: int) -> Column:
    """True when the text splits on commas into at least n fields (n - 1 commas or more)."""
    return F.length(F.substring_index(value, ",", n - 1)) < F.length(value)


def reject_reason(value: Column) -> Column:
    """Why a message cannot be parsed, or null for a well-formed one.

    Written without splitting the message into an array, so the check stays cheap when the
    optimizer copies it into a filter.
    """
    return (
        F.when(value.isNull(), F.lit(REASON_NULL))
        .when(~has_fields(value, MIN_FIELDS), F.lit(REASON_FIELDS))
        .when(epoch_ms_of(first_field(value)).isNull(), F.lit(REASON_TS))
    )


def floor_to(epoch_ms: Column, unit_ms: int) -> Column:
    """epoch_ms rounded down to a multiple of unit_ms, also for negative values."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(unit_ms))


def in_timestamp_range(epoch_ms: Column) -> Column:
    return epoch_ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def utc_day(epoch_ms: Column) -> Column:
    """The UTC date of an epoch-ms instant as yyyy-MM-dd text."""
    days = F.call_function("div", floor_to(epoch_ms, MS_PER_DAY), F.lit(MS_PER_DAY))
    return F.when(in_timestamp_range(epoch_ms), F.date_from_unix_date(days.cast("int")).cast("string"))


def utc_minute_label(epoch_ms: Column) -> Column:
    """The UTC hour and minute of an epoch-ms instant as HH:mm text."""
    minute_of_day = F.call_function("div", F.pmod(epoch_ms, F.lit(MS_PER_DAY)), F.lit(MS_PER_MINUTE))
    hours = F.call_function("div", minute_of_day, F.lit(60)).cast("string")
    minutes = F.pmod(minute_of_day, F.lit(60)).cast("string")
    return F.concat(F.lpad(hours, 2, "0"), F.lit(":"), F.lpad(minutes, 2, "0"))


def timestamp_of(epoch_ms: Column) -> Column:
    """An epoch-ms value as a timestamp; null outside the timestamp range."""
    return F.when(in_timestamp_range(epoch_ms), F.timestamp_millis(epoch_ms))
