"""The shop action log: loading, filtering, classifying and expanding actions by category."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.actions import action_kind, category_ids
from clickwise.operators.joins import join_small
from clickwise.schemas import ACTION_COLUMNS
from clickwise.sources.tables import TableSource, as_source


@dataclass(frozen=True)
class ActionFilter:
    """Which actions a batch task analyses.

    Dates are yyyy-MM-dd text compared with the row's ``date`` column, both bounds inclusive;
    ages are inclusive too. A None or empty date, or an age of 0 or less, disables that bound.
    The shipped task configuration uses ages 20 to 50 and leaves the dates to the caller.
    """

    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = 20
    end_age: int | None = 50

    def action_condition(self) -> Column:
        condition = F.lit(True)
        if self.start_date:
            condition = condition & (F.col("date") >= F.lit(self.start_date))
        if self.end_date:
            condition = condition & (F.col("date") <= F.lit(self.end_date))
        return condition

    def user_condition(self) -> Column:
        condition = F.lit(True)
        if self.start_age is not None and self.start_age > 0:
            condition = condition & (F.col("age") >= F.lit(self.start_age))
        if self.end_age is not None and self.end_age > 0:
            condition = condition & (F.col("age") <= F.lit(self.end_age))
        return condition


DEFAULT_FILTER = ActionFilter()
EVERY_ACTION = ActionFilter(start_age=None, end_age=None)


def select_filtered_actions(
    actions: DataFrame,
    users: DataFrame,
    condition: ActionFilter = DEFAULT_FILTER,
    user_cols: Sequence[str] = (),
) -> DataFrame:
    """Actions of known users within the date and age bounds, with the 13 action columns.

    ``user_cols`` names columns of the user table to add.

    An inner join on user_id: actions of unknown users drop and an action repeats once per
    matching user row. A null age fails an active age bound (the comparison is not true).
    Both conditions sit below the join, so the date bound reaches the Parquet scan.
    Spark broadcasts the kept users where their measured size allows it.
    """
    kept_users = users.where(condition.user_condition()).select("user_id", *user_cols)
    kept_actions = actions.where(condition.action_condition())
    joined = join_small(kept_actions, kept_users, "user_id")
    return joined.select(*ACTION_COLUMNS, *user_cols)


def with_kind(actions: DataFrame, kind_col: str = "kind") -> DataFrame:
    """Add the action kind: 'click', 'order', 'pay' or null."""
    return actions.withColumn(kind_col, action_kind())


def explode_categories(actions: DataFrame, distinct_ids: bool = False) -> DataFrame:
    """One row per category id an action names, with its kind, keeping the action's columns.

    With ``distinct_ids`` an order or payment list names each id once, so '1,2,2' gives 1, 2;
    otherwise repeats are kept. Searches and empty actions give no rows.
    """
    kind = action_kind()
    ids = category_ids(kind)
    if distinct_ids:
        ids = F.array_distinct(ids)
    return actions.select("*", kind.alias("kind"), F.explode(ids).alias("category_id"))


# ---- registered queries: (spark, tables) -> DataFrame ----------------------------------------


def filtered_actions(
    spark: SparkSession,
    tables: str | TableSource,
    condition: ActionFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Shop actions of known users within optional date and age ranges.

    The shared input of the category and page-conversion jobs.
    """
    source = as_source(tables)
    return select_filtered_actions(
        source.read(spark, "user_visit_action"), source.read(spark, "user_info"), condition
    )


def action_kind_classify(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Every shop action with its kind: 'click', 'order', 'pay', or null for the rest."""
    return with_kind(as_source(tables).read(spark, "user_visit_action"))


def action_category_explode(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """One row per category a shop action names, with the action's kind; repeats kept."""
    actions = as_source(tables).read(spark, "user_visit_action")
    return explode_categories(actions).select(
        "session_id", "user_id", "page_id", "action_time", "kind", "category_id"
    )

