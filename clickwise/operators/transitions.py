"""Consecutive page steps within sessions, computed without sorting a whole session in one task.

Within a session, actions are ordered by time and then by page id, and every consecutive pair is
a step. A plain ``lead()`` over ``partitionBy(session)`` would sort every action of a session in
a single task, and one crawler session can hold a large share of all rows. Instead the actions
are counted per (session, second, page), which Spark combines map-side, and each second of a
session becomes one row holding its distinct pages, sorted, with their counts. Steps follow from
that row alone, except the one that crosses into the next second:

* a page seen n times in a second steps n - 1 times to itself;
* each page steps once to the next larger page of the same second;
* the largest page of a second steps to the smallest page of the session's next second.

So the only window orders one row per distinct second of a session, whatever the number of
actions, and the whole computation is a single lineage: one scan, no repeated subplans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP_COLUMNS = ["from_page", "to_page", "from_time", "to_time", "steps"]


def session_steps(
    actions: DataFrame,
    session_cols: Sequence[str] = ("session_id",),
    time_col: str = "action_time",
    page_col: str = "page_id",
    tie_col: str | None = None,
    with_ends: bool = False,
) -> DataFrame:
    """Weighted steps: session columns, from_page, to_page, from_time, to_time, steps.

    ``steps`` is how many identical consecutive pairs the row stands for; summing it gives
    transition counts, and repeating each row ``steps`` times gives the individual pairs.
    Times must sort chronologically as text, as ``yyyy-MM-dd HH:mm:ss`` does.

    ``tie_col`` orders actions of equal time and page, nulls first; its value at the start of each
    step is returned under its own name. ``with_ends`` adds a step with null to_page and to_time
    for each session's last action, so that every action starts exactly one step.
    """
    session_cols = list(session_cols)
    tie_cols = [tie_col] if tie_col else []
    per_page = actions.groupBy(*session_cols, time_col, page_col, *tie_cols).agg(
        F.count(F.lit(1)).alias("_n")
    )
    # One row per (session, second): its distinct pages in ascending order, with counts.
    per_second = per_page.groupBy(*session_cols, time_col).agg(
        F.sort_array(
            F.collect_list(
                F.struct(F.col(page_col).alias("page"), *tie_cols, F.col("_n").alias("n"))
            )
        ).alias("_pages")
    )
    in_session = Window.partitionBy(*session_cols).orderBy(time_col)
    ordered = per_second.withColumn("_next_time", F.lead(time_col).over(in_session)).withColumn(
        "_next_first", F.lead(F.col("_pages")[0]["page"]).over(in_session)
    )

    time = F.col(time_col)
    pages = F.col("_pages")

    def step(start, to_page, to_time, steps):
        return F.struct(
            start["page"].cast("long").alias("from_page"),
            to_page.cast("long").alias("to_page"),
            time.alias("from_time"),
            to_time.alias("to_time"),
            steps.cast("long").alias("steps"),
            *[start[c].alias(c) for c in tie_cols],
        )

    repeats = F.filter(
        F.transform(pages, lambda p: step(p, p["page"], time, p["n"] - 1)),
        lambda s: s["steps"] > 0,
    )
    count = F.size(pages)
    upward = F.zip_with(
        F.slice(pages, 1, count - 1),
        F.slice(pages, 2, count - 1),
        lambda a, b: step(a, b["page"], time, F.lit(1)),
    )
    # The step into the next second, or the end of the session.
    crossing = F.array(
        step(F.element_at(pages, -1), F.col("_next_first"), F.col("_next_time"), F.lit(1))
    )
    if not with_ends:
        crossing = F.filter(crossing, lambda s: s["to_time"].isNotNull())
    exploded = ordered.select(
        *session_cols, F.explode(F.concat(repeats, upward, crossing)).alias("_step")
    )
    return exploded.select(
        *session_cols, *[F.col("_step")[c].alias(c) for c in [*STEP_COLUMNS, *tie_cols]]
    )


def expand_steps(steps: DataFrame) -> DataFrame:
    """One row per individual step, repeating each weighted row ``steps`` times."""
    return steps.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("steps").cast("int")))
    ).drop("_copy", "steps")
