"""Page-to-page conversion along a target page flow.

For a flow such as 1, 2, ..., 7, the conversion of step a->b is the number of in-session
transitions from a directly to b (pages outside the flow skipped) divided by the views of a.
Transitions come from ``session_steps``, which never sorts a whole session in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions.formatting import percent_text
from clickwise.operators.joins import join_small
from clickwise.operators.transitions import expand_steps, session_steps
from clickwise.plans.actions import DEFAULT_FILTER, ActionFilter, select_filtered_actions
from clickwise.plans.categories import DEFAULT_TASK_ID, stamp
from clickwise.sources.tables import TableSource, as_source

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def flow_pairs(flow: Sequence[int]) -> list[tuple[int, int]]:
    """Adjacent pairs of a flow, each once, in flow order."""
    pairs: list[tuple[int, int]] = []
    for a, b in zip(flow, flow[1:]):
        if (a, b) not in pairs:
            pairs.append((int(a), int(b)))
    return pairs


def page_flow_label(from_page: str = "from_page", to_page: str = "to_page"):
    return F.concat(F.col(from_page).cast("string"), F.lit("->"), F.col(to_page).cast("string"))


def flow_actions(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Actions on pages of the flow only."""
    return actions.where(F.col("page_id").isin([int(p) for p in flow]))


def page_view_counts(actions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Actions per page, of any kind."""
    return actions.groupBy(*group_cols, "page_id").agg(F.count(F.lit(1)).alias("views"))


def rates_of_steps(
    steps: DataFrame,
    group_cols: Sequence[str] = (),
    pairs: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Transitions, views of the source page and their ratio, from steps that include ends.

    Every action starts one step or ends its session, so a page's views are the sum of what
    starts from it: the log is read once and the window sees one row per pair of pages.
    """
    counts = steps.groupBy(*group_cols, "from_page", "to_page").agg(
        F.sum("steps").cast("long").alias("transitions")
    )
    from_same_page = Window.partitionBy(*group_cols, "from_page")
    counts = counts.withColumn("views", F.sum("transitions").over(from_same_page))
    counts = counts.where(F.col("to_page").isNotNull())
    if pairs is not None:
        counts = counts.where(page_flow_label().isin([f"{a}->{b}" for a, b in pairs]))
    return counts.select(
        *group_cols,
        page_flow_label().alias("page_flow"),
        "from_page",
        "to_page",
        "transitions",
        "views",
        percent_text(F.col("transitions"), F.col("views")).alias("conversion_rate"),
    )


def conversion_rates(
    actions: DataFrame,
    group_cols: Sequence[str] = (),
    pairs: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Transitions, views of the source page and their ratio for each observed page pair.

    With ``pairs``, only those (from, to) pairs are reported. A pair never observed has no row.
    Sessions are split where a group column changes.
    """
    steps = session_steps(
        actions.select(*group_cols, "session_id", "action_time", "page_id"),
        [*group_cols, "session_id"],
        with_ends=True,
    )
    return rates_of_steps(steps, group_cols, pairs)


# ---- registered queries -------------------------------------------------------------------


def _filtered(spark: SparkSession, tables: str | TableSource, condition: ActionFilter) -> DataFrame:
    source = as_source(tables)
    return select_filtered_actions(
        source.read(spark, "user_visit_action"), source.read(spark, "user_info"), condition
    )


def page_views(
    spark: SparkSession,
    tables: str | TableSource,
    condition: ActionFilter = DEFAULT_FILTER,
    flow: Sequence[int] = DEFAULT_FLOW,
) -> DataFrame:
    """Views of each flow page among filtered actions: the denominators of conversion."""
    actions = flow_actions(_filtered(spark, tables, condition).select("page_id"), flow)
    return page_view_counts(actions).select("page_id", "views")


def session_page_transitions(
    spark: SparkSession,
    tables: str | TableSource,
    flow: Sequence[int] = DEFAULT_FLOW,
) -> DataFrame:
    """Every step between flow pages within a session over the whole log, one row per step."""
    actions = as_source(tables).read(spark, "user_visit_action")
    kept = flow_actions(actions.select("session_id", "action_time", "page_id"), flow)
    steps = expand_steps(session_steps(kept))
    return steps.select("session_id", "from_page", "to_page", "from_time", "to_time")


def page_conversion_rate(
    spark: SparkSession,
    tables: str | TableSource,
    condition: ActionFilter = DEFAULT_FILTER,
    flow: Sequence[int] = DEFAULT_FLOW,
    task_id: str = DEFAULT_TASK_ID,
) -> DataFrame:
    """Conversion of each adjacent pair of the flow among filtered actions."""
    actions = flow_actions(
        _filtered(spark, tables, condition).select("session_id", "action_time", "page_id"), flow
    )
    return stamp(conversion_rates(actions, pairs=flow_pairs(flow)), task_id)


def page_conversion_all_pairs(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Conversion from every page to every page that directly follows it, whole log."""
    actions = as_source(tables).read(spark, "user_visit_action")
    return conversion_rates(actions.select("session_id", "action_time", "page_id"))


def page_conversion_by_day(
    spark: SparkSession,
    tables: str | TableSource,
    condition: ActionFilter = DEFAULT_FILTER,
    flow: Sequence[int] = DEFAULT_FLOW,
) -> DataFrame:
    """Flow conversion computed separately for each date; sessions split at date changes."""
    actions = flow_actions(
        _filtered(spark, tables, condition).select("date", "session_id", "action_time", "page_id"),
        flow,
    )
    return conversion_rates(actions, group_cols=["date"], pairs=flow_pairs(flow))


def page_conversion_by_area(
    spark: SparkSession,
    tables: str | TableSource,
    condition: ActionFilter = DEFAULT_FILTER,
    flow: Sequence[int] = DEFAULT_FLOW,
) -> DataFrame:
    """Flow conversion for each sales area: the area of the city in which a step starts.

    Actions of one second and page are ordered by city id. Actions in unknown cities take part in
    their session's steps but belong to no area; cities without an area form a group of their own.
    """
    actions = flow_actions(
        _filtered(spark, tables, condition).select(
            "session_id", "action_time", "page_id", "city_id"
        ),
        flow,
    )
    steps = session_steps(actions, tie_col="city_id", with_ends=True)
    per_city = steps.groupBy("city_id", "from_page", "to_page").agg(F.sum("steps").alias("steps"))
    cities = as_source(tables).read(spark, "city_info").select("city_id", "area")
    return rates_of_steps(join_small(per_city, cities, "city_id"), ["area"], flow_pairs(flow))
