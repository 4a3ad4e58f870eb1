"""Clicks per group with a share-of-total summary of the group's leading members.

Used for "top products per area, with a city breakdown": each group gets its click total and a
remark such as ``A:50.00%, B:25.00%, 其他:25.00%`` naming its two leading cities and the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.formatting import percent_text

# Label of the remainder share in a remark; it means "other".
OTHER_LABEL = "其他"


def totals_with_leaders(
    member_counts: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    count_col: str = "clicks",
    leaders: int = 2,
    total_col: str = "click_count",
    remark_col: str = "remark",
    other_label: str = OTHER_LABEL,
) -> DataFrame:
    """One row per group: its total and a remark on its leading members.

    ``member_counts`` holds one row per (group, member) with its count. Members lead by count
    descending, then member name ascending. The remark lists each leader as ``name:p``, then the
    remainder as ``<other_label>:q``, joined by ', '; p and q are shares of the group total with
    two decimals, rounded half to even, and q comes from integer counts so it is never negative.
    """
    group_cols = list(group_cols)
    group = Window.partitionBy(*group_cols)
    ranked = (
        member_counts.withColumn(total_col, F.sum(count_col).over(group))
        .withColumn(
            "_pos",
            F.row_number().over(group.orderBy(F.desc(count_col), F.asc(member_col))),
        )
        .where(F.col("_pos") <= leaders)
    )
    grouped = ranked.groupBy(*group_cols, total_col).agg(
        F.array_sort(
            F.collect_list(F.struct("_pos", F.col(member_col).alias("m"), F.col(count_col).alias("c")))
        ).alias("_leaders")
    )
    total = F.col(total_col)
    shares = F.transform(
        "_leaders", lambda x: F.concat(x["m"], F.lit(":"), percent_text(x["c"], total))
    )
    rest = total - F.aggregate("_leaders", F.lit(0).cast("long"), lambda acc, x: acc + x["c"])
    remark = F.concat_ws(
        ", ", shares, F.concat(F.lit(other_label), F.lit(":"), percent_text(rest, total))
    )
    return grouped.select(*group_cols, total.cast("long").alias(total_col), remark.alias(remark_col))
