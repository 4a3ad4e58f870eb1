"""Category analyses: the top categories by clicks, orders and payments, and their top sessions.

Counting explodes each action into the category ids it names and aggregates with ``count_if``,
so the three counts come from one pass and one shuffle whose map side already combines rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.actions import CLICK, ORDER, PAY
from clickwise.operators.joins import join_small
from clickwise.operators.topk import top_k_rows
from clickwise.plans.actions import (
    DEFAULT_FILTER,
    EVERY_ACTION,
    ActionFilter,
    explode_categories,
    select_filtered_actions,
)
from clickwise.sources.tables import TableSource, as_source

DEFAULT_TASK_ID = "default"
TOP_CATEGORIES = 10
TOP_SESSIONS = 10

COUNT_COLUMNS = ["click_count", "order_count", "pay_count"]


def count_by_category(actions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Click, order and payment counts per category (and per group_cols), zeros for none.

    A repeated id in an order or payment list counts each time it appears.
    """
    needed = [
        *group_cols,
        "click_category_id",
        "order_category_ids",
        "pay_category_ids",
    ]
    named = explode_categories(actions.select(*needed))
    kind = F.col("kind")
    return named.groupBy(*group_cols, "category_id").agg(
        F.count_if(kind == CLICK).alias("click_count"),
        F.count_if(kind == ORDER).alias("order_count"),
        F.count_if(kind == PAY).alias("pay_count"),
    )


def category_ranking_order():
    return [
        F.desc("click_count"),
        F.desc("order_count"),
        F.desc("pay_count"),
        F.asc("category_id"),
    ]


def top_categories(counts: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The k best categories: clicks, then orders, then payments, all descending; then id."""
    return counts.orderBy(*category_ranking_order()).limit(k)


def top_categories_per_group(
    counts: DataFrame, group_cols: Sequence[str], k: int = TOP_CATEGORIES
) -> DataFrame:
    """The k best categories within each group, ranked as in ``top_categories``."""
    return top_k_rows(counts, group_cols, category_ranking_order(), k).drop("rank")


def session_counts(actions: DataFrame) -> DataFrame:
    """Actions per (category, session); an order or payment names each listed id once."""
    named = explode_categories(
        actions.select(
            "session_id", "click_category_id", "order_category_ids", "pay_category_ids"
        ),
        distinct_ids=True,
    )
    return named.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("action_count"))


def top_sessions(counts: DataFrame, k: int = TOP_SESSIONS) -> DataFrame:
    """At most k sessions per category by action count, ties by session id."""
    ranked = top_k_rows(
        counts, ["category_id"], [F.desc("action_count"), F.asc("session_id")], k
    )
    return ranked.drop("rank")


def top_category_sessions(
    actions: DataFrame,
    categories: DataFrame,
    k: int = TOP_SESSIONS,
    categories_at_most: int | None = TOP_CATEGORIES,
) -> DataFrame:
    """Top sessions of the given categories only; ``categories`` has a category_id column.

    The categories are normally a top-k list, at most ``categories_at_most`` rows, so the semi
    join broadcasts them; pass None for a list of unknown size to have it checked first. The
    semi join sits below the per-session count, so only actions of wanted categories shuffle.
    """
    named = explode_categories(
        actions.select(
            "session_id", "click_category_id", "order_category_ids", "pay_category_ids"
        ),
        distinct_ids=True,
    )
    wanted = join_small(
        named, categories.select("category_id"), "category_id", "left_semi",
        known_rows=categories_at_most,
    )
    counts = wanted.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("action_count"))
    return top_sessions(counts, k)


def stamp(df: DataFrame, task_id: str) -> DataFrame:
    """Prefix every row with the run's task id."""
    return df.select(F.lit(task_id).alias("task_id"), "*")


# ---- registered queries -------------------------------------------------------------------


def _filtered(spark: SparkSession, tables: str | TableSource, condition: ActionFilter) -> DataFrame:
    source = as_source(tables)
    return select_filtered_actions(
        source.read(spark, "user_visit_action"), source.read(spark, "user_info"), condition
    )


def category_top10(
    spark: SparkSession,
    tables: str | TableSource,
    condition: ActionFilter = DEFAULT_FILTER,
    task_id: str = DEFAULT_TASK_ID,
) -> DataFrame:
    """The ten categories with most clicks, then orders, then payments, among filtered actions."""
    top = top_categories(count_by_category(_filtered(spark, tables, condition)))
    return stamp(top.select("category_id", *COUNT_COLUMNS), task_id)


def category_session_top10(
    spark: SparkSession,
    tables: str | TableSource,
    condition: ActionFilter = DEFAULT_FILTER,
    task_id: str = DEFAULT_TASK_ID,
) -> DataFrame:
    """For each of the ten top categories, the ten sessions with most actions naming it."""
    actions = _filtered(spark, tables, condition)
    top = top_categories(count_by_category(actions))
    sessions = top_category_sessions(actions, top)
    return stamp(sessions.select("category_id", "session_id", "action_count"), task_id)


def category_session_top10_all(
    spark: SparkSession,
    tables: str | TableSource,
    condition: ActionFilter = DEFAULT_FILTER,
) -> DataFrame:
    """For every category, the ten sessions with most actions naming it among filtered actions."""
    sessions = top_sessions(session_counts(_filtered(spark, tables, condition)))
    return sessions.select("category_id", "session_id", "action_count")


def category_top10_by_day(
    spark: SparkSession,
    tables: str | TableSource,
    condition: ActionFilter = DEFAULT_FILTER,
) -> DataFrame:
    """For each day (the date column), the ten best categories among filtered actions."""
    counts = count_by_category(_filtered(spark, tables, condition), ["date"])
    return top_categories_per_group(counts, ["date"]).select("date", "category_id", *COUNT_COLUMNS)


def category_top10_by_area(
    spark: SparkSession,
    tables: str | TableSource,
    condition: ActionFilter = DEFAULT_FILTER,
) -> DataFrame:
    """For each sales area, the ten best categories among filtered actions.

    Actions join the city table by city_id (unmatched ones drop; a null area is its own group).
    The city table is a fixed-size dimension, broadcast after a size check.
    """
    source = as_source(tables)
    cities = source.read(spark, "city_info").select("city_id", "area")
    actions = join_small(_filtered(spark, tables, condition), cities, "city_id")
    counts = count_by_category(actions, ["area"])
    return top_categories_per_group(counts, ["area"]).select("area", "category_id", *COUNT_COLUMNS)


def category_top10_by_age_band(
    spark: SparkSession,
    tables: str | TableSource,
    condition: ActionFilter = EVERY_ACTION,
) -> DataFrame:
    """For each ten-year age band of the acting users, the ten best categories.

    ``band_start`` is the band's lowest age; users of unknown age form a band of their own.
    """
    source = as_source(tables)
    actions = select_filtered_actions(
        source.read(spark, "user_visit_action"), source.read(spark, "user_info"), condition, ["age"]
    )
    age = F.col("age").cast("long")
    banded = actions.withColumn("band_start", age - F.pmod(age, F.lit(10)))
    counts = count_by_category(banded, ["band_start"])
    top = top_categories_per_group(counts, ["band_start"])
    return top.select("band_start", "category_id", *COUNT_COLUMNS)


def category_action_counts(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Click, order and payment counts of every category over the whole action log."""
    actions = as_source(tables).read(spark, "user_visit_action")
    return count_by_category(actions).select("category_id", *COUNT_COLUMNS)


def category_session_action_counts(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Actions per category and session over the whole log, all kinds together."""
    actions = as_source(tables).read(spark, "user_visit_action")
    return session_counts(actions).select("category_id", "session_id", "action_count")
