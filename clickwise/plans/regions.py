"""Regional product analyses: each area's most-clicked product names with a city breakdown.

Product clicks are counted per (product id, city id) before any join, then joined to the city
table (a fixed-size dimension, broadcast after a size check) and to the product table (a growing
dimension, left to the planner and adaptive execution). Every later step works on aggregates:
group totals, the two leading cities and the rank within the area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators.joins import join_small
from clickwise.operators.shares import OTHER_LABEL, totals_with_leaders
from clickwise.operators.topk import top_k_with_ties
from clickwise.plans.actions import DEFAULT_FILTER, ActionFilter, select_filtered_actions
from clickwise.sources.tables import TableSource, as_source

TOP_PRODUCTS = 3


def product_city_clicks(
    actions: DataFrame, cities: DataFrame, products: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Clicks per (group, area, product name, city name); rows without a city or product drop.

    Clicks are first counted per (product id, city id) on the map side, so the joins see one row
    per pair instead of one per click and a best-selling product cannot overload a reducer.
    """
    clicks = actions.where(
        F.col("click_product_id").isNotNull() & (F.col("click_product_id") > -1)
    ).select(*group_cols, "city_id", F.col("click_product_id").alias("product_id"))
    pairs = clicks.groupBy(*group_cols, "city_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    with_city = join_small(pairs, cities.select("city_id", "city_name", "area"), "city_id")
    named = with_city.join(products.select("product_id", "product_name"), "product_id", "inner")
    return named.groupBy(*group_cols, "area", "product_name", "city_name").agg(
        F.sum("_n").cast("long").alias("clicks")
    )


def area_product_totals(
    per_city: DataFrame, group_cols: Sequence[str] = (), other_label: str = OTHER_LABEL
) -> DataFrame:
    """Clicks per (group, area, product name) with the remark on its two leading cities."""
    keys = [*group_cols, "area", "product_name"]
    return totals_with_leaders(per_city, keys, "city_name", "clicks", other_label=other_label)


def rank_in_area(
    totals: DataFrame, group_cols: Sequence[str] = (), k: int | None = TOP_PRODUCTS
) -> DataFrame:
    """Rank products within their area by clicks, ties sharing a rank; keep rank k or better.

    With k, a ranking window does the work (Spark limits each group to its top rows on the map
    side). Without k every product needs its rank, and an area can hold a large share of all
    products, so the rank comes from a histogram instead: the number of products per
    (area, click count), a running sum over the distinct counts of the area, and a join back
    on (area, click count). No task ever sorts a whole area.
    """
    keys = [*group_cols, "area"]
    if k is not None:
        return top_k_with_ties(totals, keys, [F.desc("click_count")], k)
    histogram = totals.groupBy(*keys, "click_count").agg(F.count(F.lit(1)).alias("_same"))
    higher = F.sum("_same").over(
        Window.partitionBy(*keys).orderBy(F.desc("click_count")).rowsBetween(
            Window.unboundedPreceding, -1
        )
    )
    ranks = histogram.select(
        *keys, "click_count", (F.coalesce(higher, F.lit(0)) + 1).cast("int").alias("rank")
    )
    on = [totals[c].eqNullSafe(ranks[c]) for c in keys] + [
        totals["click_count"] == ranks["click_count"]
    ]
    return totals.join(ranks, on, "inner").select(totals["*"], ranks["rank"])


def _inputs(spark: SparkSession, tables: str | TableSource):
    source = as_source(tables)
    return (
        source.read(spark, "user_visit_action"),
        source.read(spark, "city_info"),
        source.read(spark, "product_info"),
    )


# ---- registered queries -------------------------------------------------------------------


def area_product_top3(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Each area's three most-clicked product names, ties kept, over the whole action log."""
    actions, cities, products = _inputs(spark, tables)
    totals = area_product_totals(product_city_clicks(actions, cities, products))
    return rank_in_area(totals).select("area", "product_name", "click_count", "remark")


def area_product_top3_filtered(
    spark: SparkSession,
    tables: str | TableSource,
    condition: ActionFilter = DEFAULT_FILTER,
) -> DataFrame:
    """As ``area_product_top3``, over the actions the date, age and user filter keeps."""
    actions, cities, products = _inputs(spark, tables)
    kept = select_filtered_actions(actions, as_source(tables).read(spark, "user_info"), condition)
    totals = area_product_totals(product_city_clicks(kept, cities, products))
    return rank_in_area(totals).select("area", "product_name", "click_count", "remark")


def area_product_top3_by_day(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """For each date and area, the three most-clicked product names, ties kept."""
    actions, cities, products = _inputs(spark, tables)
    totals = area_product_totals(product_city_clicks(actions, cities, products, ["date"]), ["date"])
    ranked = rank_in_area(totals, ["date"])
    return ranked.select("date", "area", "product_name", "click_count", "remark")


def area_product_click_ranking(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Clicks of every area and product name, ranked within the area with ties."""
    actions, cities, products = _inputs(spark, tables)
    totals = area_product_totals(product_city_clicks(actions, cities, products))
    ranked = rank_in_area(totals, k=None)
    return ranked.select(
        "area", "product_name", "click_count", F.col("rank").cast("int").alias("rank"), "remark"
    )
