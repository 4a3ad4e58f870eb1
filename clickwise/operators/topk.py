"""Top-k per group.

Both forms filter on a ranking window function, which Spark plans as a partial group limit
before the shuffle and a final one after it, so a hot group reaches its reducer as at most k rows
per map task rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most k rows per group, numbered 1..k by order_by; ties broken by the order given."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def top_k_with_ties(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank (1 + rows ranked strictly higher in the group) is k or better."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= k)
