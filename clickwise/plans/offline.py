"""The batch task: one task id, filtered actions computed once, four analyses written out.

``run_offline_task`` filters the action log once, keeps the result in memory and on executor
disk for the three analyses that share it, and writes:

* ``category_top10``: the ten best categories (rows replaced, definition kept);
* ``category_top10_session_count``: the top sessions of those categories (recreated);
* ``page_conversion_rate``: conversion along the target flow (rows replaced, definition kept);
* ``area_click_top10``: each area's top products over the whole log (recreated).

Results go to any sink with ``replace_rows`` and ``recreate``: catalog tables
(``CatalogResultSink``) or a JDBC database (``JdbcResultSink``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.plans import categories, funnel, regions
from clickwise.plans.actions import DEFAULT_FILTER, ActionFilter, select_filtered_actions
from clickwise.plans.categories import (
    COUNT_COLUMNS,
    count_by_category,
    stamp,
    top_categories,
    top_category_sessions,
)
from clickwise.plans.funnel import DEFAULT_FLOW, conversion_rates, flow_actions, flow_pairs
from clickwise.plans.regions import area_product_totals, product_city_clicks, rank_in_area
from clickwise.schemas import TABLE_SCHEMAS
from clickwise.sinks.catalog import (
    DIVIDED_BY,
    CatalogResultSink,
    ensure_database,
    load_shop_tables,
    overwrite_table,
)
from clickwise.sources.tables import TableSource, as_source

RESULT_TABLES = [
    "category_top10",
    "category_top10_session_count",
    "page_conversion_rate",
    "area_click_top10",
]

SHARED_COLUMNS = [
    "session_id",
    "page_id",
    "action_time",
    "click_category_id",
    "order_category_ids",
    "pay_category_ids",
]

DEFAULT_RESULTS_DATABASE = "shop_reports"
DEFAULT_SHOP_DATABASE = "shop"


def run_offline_task(
    spark: SparkSession,
    tables: str | TableSource,
    sink,
    condition: ActionFilter = DEFAULT_FILTER,
    flow: Sequence[int] = DEFAULT_FLOW,
    task_id: str | None = None,
) -> str:
    """Run the four batch analyses for one task and write them to ``sink``; return the task id."""
    task_id = task_id or str(uuid.uuid4())
    source = as_source(tables)
    # Only the columns the three shared analyses read are kept, not the whole action row.
    actions = select_filtered_actions(
        source.read(spark, "user_visit_action"), source.read(spark, "user_info"), condition
    ).select(*SHARED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        top = top_categories(count_by_category(actions)).select("category_id", *COUNT_COLUMNS)
        top = top.persist(StorageLevel.MEMORY_AND_DISK)
        sink.replace_rows(stamp(top, task_id), "category_top10")
        sessions = top_category_sessions(actions, top).select(
            "category_id", "session_id", "action_count"
        )
        sink.recreate(stamp(sessions, task_id), "category_top10_session_count")
        top.unpersist()

        steps = flow_actions(actions.select("session_id", "action_time", "page_id"), flow)
        sink.replace_rows(stamp(conversion_rates(steps, pairs=flow_pairs(flow)), task_id),
                          "page_conversion_rate")
    finally:
        actions.unpersist()

    areas = rank_in_area(
        area_product_totals(
            product_city_clicks(
                source.read(spark, "user_visit_action"),
                source.read(spark, "city_info"),
                source.read(spark, "product_info"),
            )
        )
    ).select("area", "product_name", "click_count", "remark")
    sink.recreate(areas, "area_click_top10")
    return task_id


# ---- registered queries -------------------------------------------------------------------


def stored_category_top10(spark: SparkSession, tables: str | TableSource, **parameters) -> DataFrame:
    """The ten best categories, as result table ``category_top10`` holds them after this run."""
    sink = CatalogResultSink(spark, DEFAULT_RESULTS_DATABASE)
    sink.replace_rows(categories.category_top10(spark, tables, **parameters), "category_top10")
    return sink.read("category_top10")


def stored_category_sessions(spark: SparkSession, tables: str | TableSource, **parameters) -> DataFrame:
    """The top sessions of the ten best categories, as ``category_top10_session_count`` holds them."""
    sink = CatalogResultSink(spark, DEFAULT_RESULTS_DATABASE)
    sink.recreate(categories.category_session_top10(spark, tables, **parameters), "category_top10_session_count")
    return sink.read("category_top10_session_count")


def stored_page_conversion(spark: SparkSession, tables: str | TableSource, **parameters) -> DataFrame:
    """Conversion along the target flow, as result table ``page_conversion_rate`` holds it."""
    sink = CatalogResultSink(spark, DEFAULT_RESULTS_DATABASE)
    sink.replace_rows(funnel.page_conversion_rate(spark, tables, **parameters), "page_conversion_rate")
    return sink.read("page_conversion_rate")


def stored_area_products(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Each area's top products, as result table ``area_click_top10`` holds them."""
    sink = CatalogResultSink(spark, DEFAULT_RESULTS_DATABASE)
    sink.recreate(regions.area_product_top3(spark, tables), "area_click_top10")
    return sink.read("area_click_top10")


def offline_task_run(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Run the batch task into catalog database ``shop_reports``; rows written per result table."""
    sink = CatalogResultSink(spark, DEFAULT_RESULTS_DATABASE)
    run_offline_task(spark, tables, sink)
    counts = [
        sink.read(name).select(F.lit(name).alias("result_table")) for name in RESULT_TABLES
    ]
    union = counts[0]
    for more in counts[1:]:
        union = union.unionByName(more)
    return union.groupBy("result_table").agg(F.count(F.lit(1)).alias("rows"))


def shop_actions_load(
    spark: SparkSession,
    tables: str | TableSource,
    database: str = DEFAULT_SHOP_DATABASE,
    action_table: str = "user_visit_action",
) -> DataFrame:
    """Load the raw action log into ``database.action_table``, and the user, city and product
    tables beside it under their own names; return the action table read back.

    Every table is replaced as a whole, with its fixed schema and values unchanged, so a second
    run leaves the same contents. The action table is divided by date, and analyses of a range of
    dates read only its days.
    """
    source = as_source(tables)
    ensure_database(spark, database)
    load_shop_tables(spark, source, database, ["user_info", "city_info", "product_info"])
    return overwrite_table(
        spark,
        source.read(spark, "user_visit_action"),
        f"`{database}`.`{action_table}`",
        TABLE_SCHEMAS["user_visit_action"],
        DIVIDED_BY["user_visit_action"],
    )
