"""Joins whose small side is broadcast only where its size is known."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side proven to have at most this many rows is broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    known_rows: int | None = None,
) -> DataFrame:
    """Join big to small, broadcasting small when ``known_rows`` proves that it is small.

    ``known_rows`` is an upper bound that follows from the plan itself, such as the k of a top-k
    list. Without one the choice is Spark's: by the size of the scanned files, or at run time by
    the bytes that adaptive execution has measured. No job runs while the query is built.
    """
    if known_rows is not None and known_rows <= DEFAULT_BROADCAST_ROWS:
        small = F.broadcast(small)
    return big.join(small, on, how)
